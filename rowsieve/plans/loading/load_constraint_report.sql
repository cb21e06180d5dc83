WITH cells AS (
    SELECT *
    FROM (SELECT CAST(COLUMNS(*) AS varchar) FROM {{ clean_and_load }})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), checks (check_name, column_name, max_length) AS (
    SELECT 'not_null', unnest(['employee_id', 'first_name', 'last_name', 'full_name', 'email', 'hire_date']), NULL
    UNION ALL SELECT 'unique', unnest(['employee_id', 'email']), NULL
    UNION ALL SELECT 'length', unnest(['full_name', 'email', 'job_title']), 100
    UNION ALL SELECT 'length', unnest(['first_name', 'last_name', 'email_domain', 'department', 'city']), 50
    UNION ALL SELECT 'length', unnest(['salary_band', 'status']), 20
    UNION ALL VALUES ('length', 'zip_code', 10), ('length', 'state', 2)
)
SELECT check_name,
       checks.column_name,
       CASE check_name WHEN 'not_null' THEN count(cells.column_name) - count(cell)
                       WHEN 'unique' THEN count(cell) - count(DISTINCT cell)
                       ELSE count(*) FILTER (length(rtrim(cell, ' ')) > max_length) END AS violations
FROM checks LEFT JOIN cells ON cells.column_name = checks.column_name
GROUP BY check_name, checks.column_name
