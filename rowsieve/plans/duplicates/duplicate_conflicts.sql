SELECT employee_id,
       column_name,
       count(DISTINCT nullif(lower(trim(cell, ' ')), '')) AS distinct_values,
       count(*) AS records
FROM {{ raw_cells }} JOIN employees_raw USING (row_no)
WHERE trim(employee_id, ' ') <> ''
GROUP BY ALL
HAVING distinct_values > 1
