SELECT 'unique' AS check_name,
       'employee_id' AS column_name,
       count(employee_id) - count(DISTINCT employee_id) AS violations,
       count(DISTINCT employee_id) FILTER (holders > 1) AS repeated_values
FROM (SELECT employee_id, count(*) OVER (PARTITION BY employee_id) AS holders FROM employees_staged)
UNION ALL
SELECT 'unique', 'email', count(email) - count(DISTINCT email), count(DISTINCT email) FILTER (holders > 1)
FROM (SELECT email, count(*) OVER (PARTITION BY email) AS holders FROM employees_staged)
