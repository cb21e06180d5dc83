WITH records AS {{ csv_records }}, headers AS (
    SELECT export_files.file_id,
           coalesce(fields, []) AS names,
           ['employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary',
            'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status'] AS expected
    FROM export_files LEFT JOIN records ON records.file_id = export_files.file_id AND record_no = 0
)
SELECT headers.file_id,
       count(fields) AS records,
       count(*) FILTER (len(fields) < len(names)) AS short_records,
       count(*) FILTER (len(fields) > len(names)) AS long_records,
       CAST(15 - len(list_intersect(expected, names)) AS int) AS missing_columns,
       CAST(len([n FOR n IN names IF NOT list_contains(expected, n)]) AS int) AS extra_columns,
       names = expected AS header_ok
FROM headers LEFT JOIN records ON records.file_id = headers.file_id AND record_no > 0
GROUP BY headers.file_id, names, expected
