SELECT column_name, lower(trim(cell, ' ')) AS key_value, count(*) AS records
FROM {{ raw_cells }}
WHERE column_name IN ('employee_id', 'email', 'manager_id') AND trim(cell, ' ') <> ''
GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(*) FROM employees_raw)
