SELECT 'stored' AS origin, employee_id AS source_id, employee_id, email, status, created_at, updated_at
FROM employees_stored
UNION ALL
SELECT 'staged', stage_id, employee_id, email, 'Active', TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01'
FROM employees_staged
