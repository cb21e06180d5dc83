WITH wanted AS (
    SELECT ['employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary',
            'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status'] AS names
), headers AS (
    WITH export_files AS (FROM file_deliveries) SELECT * FROM {{ csv_records }} WHERE record_no = 0
), checked AS (
    SELECT file_id, content, [n FOR n IN names IF NOT list_contains(coalesce(fields, []), n)] AS missing
    FROM file_deliveries LEFT JOIN headers USING (file_id), wanted
), outcomes AS (
    WITH export_files AS (FROM checked WHERE missing = []), employees_raw AS (
        SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_no, * FROM {{ read_csv_exports }}
    )
    SELECT count(*) AS records,
           count(*) FILTER (outcome = 'clean') AS clean,
           count(*) FILTER (outcome NOT IN ('clean', 'undecided')) AS rejected
    FROM {{ judged_records }}
), offers AS (
    SELECT 1 AS attempt, count(*) AS offered_files, count(*) FILTER (missing <> []) AS incomplete_files,
           flatten(list(missing)) AS missing
    FROM checked
    UNION ALL
    SELECT 2, count(*), 0, [] FROM checked WHERE missing = []
)
SELECT attempt,
       offered_files,
       incomplete_files,
       coalesce(array_to_string([n FOR n IN names IF list_contains(missing, n)], ','), '') AS missing_columns,
       incomplete_files = 0 AND records > 0 AS loaded,
       if(loaded, clean, (SELECT count(*) FROM employees_stored)) AS clean_rows,
       if(loaded, rejected, (SELECT count(*) FROM reject_archive)) AS rejected_rows
FROM offers, outcomes, wanted
