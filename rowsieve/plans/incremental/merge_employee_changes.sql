WITH latest AS (
    FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT latest.* EXCLUDE (change_id, change_type, changed_at, received_at),
       CASE WHEN held.employee_id IS NULL THEN changed_at ELSE held.created_at END AS created_at,
       changed_at AS updated_at
FROM latest LEFT JOIN employees_stored AS held ON held.employee_id = latest.employee_id
WHERE change_type <> 'delete'
UNION ALL
SELECT * FROM employees_stored ANTI JOIN latest USING (employee_id)
