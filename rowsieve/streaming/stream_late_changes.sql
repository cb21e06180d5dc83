SELECT DISTINCT change_id, employee_id, change_type, changed_at, received_at > changed_at + INTERVAL 1 HOUR AS is_late
FROM employee_changes
