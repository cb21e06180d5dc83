WITH records AS (
    SELECT row_no, exported_at, department, status,
           TRY_CAST(regexp_extract(trim(employee_id, ' '), '^([+-]?\d+)(\.\d*)?$', 1) AS bigint) AS employee_id
    FROM employees_raw
    WHERE exported_at IS NOT NULL
), paired AS (
    SELECT row_no, employee_id, change_id, changed_at,
           changed_at <= exported_at AS is_earlier,
           CASE WHEN change_type = 'delete' THEN 'deleted'
                WHEN [lower(trim(coalesce(v, ''), ' ')) FOR v IN [records.department, records.status]]
                     <> [lower(trim(coalesce(v, ''), ' ')) FOR v IN [feed.department, feed.status]]
                THEN 'outdated' END AS conflict
    FROM records JOIN (SELECT DISTINCT * FROM employee_changes) AS feed USING (employee_id)
), summed AS (
    SELECT row_no, employee_id,
           last(conflict ORDER BY changed_at, change_id) FILTER (is_earlier) AS in_force,
           last(change_id ORDER BY changed_at, change_id) FILTER (is_earlier) AS change_id,
           count(*) FILTER (NOT is_earlier) AS later_changes
    FROM paired
    GROUP BY row_no, employee_id
)
SELECT row_no, employee_id, coalesce(in_force, 'overtaken') AS problem, change_id, later_changes
FROM summed
WHERE in_force IS NOT NULL OR later_changes > 0
