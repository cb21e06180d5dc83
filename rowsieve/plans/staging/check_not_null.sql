SELECT 'not_null' AS check_name, column_name, violations
FROM (
    SELECT count(*) - count(COLUMNS(['employee_id', 'first_name', 'last_name', 'email', 'hire_date']))
    FROM employees_staged
) UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
