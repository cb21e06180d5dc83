WITH instants AS (
    SELECT employee_id, changed_at, department, salary, status,
           CASE WHEN change_type <> 'delete' THEN [department, CAST(salary AS varchar), status] END AS tracked
    FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
), moves AS (
    FROM instants QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS valid_to FROM moves
)
SELECT employee_id,
       CAST(row_number() OVER (PARTITION BY employee_id ORDER BY changed_at) AS int) AS version_no,
       changed_at AS valid_from,
       valid_to, department, salary, status
FROM periods
WHERE tracked IS NOT NULL
