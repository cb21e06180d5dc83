WITH states AS (
    SELECT employee_id, changed_at, change_id, change_type, department, salary FROM employee_changes
    UNION ALL
    SELECT employee_id, TIMESTAMP '-infinity', 0, 'stored', department, salary FROM employees_stored
), spans AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity') OVER timeline AS ended
    FROM states
    WINDOW timeline AS (PARTITION BY employee_id ORDER BY changed_at, change_id)
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS date) AS report_day
)
SELECT report_day, department, count(*) AS headcount, CAST(coalesce(sum(salary), 0) AS decimal(20, 2)) AS salary_total
FROM days JOIN spans ON changed_at < report_day + 1 AND ended >= report_day + 1
WHERE change_type <> 'delete'
GROUP BY ALL
