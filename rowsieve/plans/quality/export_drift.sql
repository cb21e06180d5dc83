WITH both_tables AS (
    SELECT true AS is_new, department, job_title, state, status FROM employees_raw
    UNION ALL
    SELECT false, department, job_title, state, status FROM employees_stored
), counts AS (
    SELECT column_name,
           count(*) FILTER (is_new) AS in_new,
           count(*) FILTER (NOT is_new) AS in_old,
           (SELECT nullif(count(*), 0) FROM employees_raw) AS new_rows,
           (SELECT nullif(count(*), 0) FROM employees_stored) AS old_rows
    FROM both_tables UNPIVOT INCLUDE NULLS (cell FOR column_name IN (department, job_title, state, status))
    GROUP BY column_name, coalesce(lower(trim(cell, ' ')), '')
)
SELECT column_name,
       sum(abs(in_new * old_rows - in_old * new_rows)) / (2 * max(new_rows * old_rows)) AS distance,
       count(*) FILTER (in_old = 0) AS new_values,
       count(*) FILTER (in_new = 0) AS lost_values
FROM (SELECT unnest(['department', 'job_title', 'state', 'status']) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
