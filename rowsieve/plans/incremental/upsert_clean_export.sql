WITH sent AS {{ mergeable_export }}
SELECT employee_id,
       sent.email,
       sent.hire_date,
       sent.salary,
       CASE WHEN held.employee_id IS NULL THEN TIMESTAMP '2026-01-01' ELSE held.created_at END AS created_at,
       TIMESTAMP '2026-01-01' AS updated_at
FROM sent LEFT JOIN employees_stored AS held USING (employee_id)
UNION ALL
SELECT employee_id, email, hire_date, salary, created_at, updated_at
FROM employees_stored ANTI JOIN sent USING (employee_id)
