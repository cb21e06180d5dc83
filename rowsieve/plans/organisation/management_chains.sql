WITH RECURSIVE below (employee_id, chain_end, top_id, depth) AS (
    SELECT employee_id, CASE WHEN manager_id IS NULL THEN 'top' ELSE 'unknown_manager' END, employee_id, 0
    FROM employees_stored
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees_stored)
    UNION ALL
    SELECT staff.employee_id, chain_end, top_id, depth + 1
    FROM below JOIN employees_stored AS staff ON staff.manager_id = below.employee_id
)
SELECT employee_id, coalesce(chain_end, 'loop') AS chain_end, top_id, depth
FROM employees_stored LEFT JOIN below USING (employee_id)
