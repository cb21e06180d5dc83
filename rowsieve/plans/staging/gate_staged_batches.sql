SELECT batch_id,
       count(DISTINCT stage_id) AS offered_rows,
       count(DISTINCT stage_id) FILTER (check_name = 'not_null') AS null_rows,
       count(DISTINCT stage_id) FILTER (check_name = 'unique') AS repeat_rows,
       count(DISTINCT stage_id) FILTER (check_name = 'length') AS long_rows,
       count(check_name) = 0 AS accepted,
       CASE WHEN accepted THEN offered_rows ELSE 0 END AS loaded_rows
FROM employees_staged LEFT JOIN (FROM {{ staged_breaches }} WHERE in_batch) USING (stage_id, batch_id)
GROUP BY batch_id
