SELECT file_id,
       count(*) AS records,
       count(*) FILTER (list_contains([trim(coalesce(v, ''), ' ') FOR v IN critical], '')) AS incomplete_records
FROM (SELECT file_id, [employee_id, first_name, last_name, email, hire_date] AS critical FROM {{ read_csv_exports }})
GROUP BY file_id
