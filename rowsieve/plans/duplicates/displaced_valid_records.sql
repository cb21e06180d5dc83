SELECT employee_id,
       min(row_no) AS row_no,
       count(*) AS valid_records,
       arg_min(CASE WHEN repeated_id THEN 'id' ELSE 'email' END, row_no) AS cause
FROM {{ judged_records }}
WHERE NOT (missing_critical OR invalid_email OR future_hire_date)
GROUP BY employee_id
HAVING bool_and(is_duplicate)
