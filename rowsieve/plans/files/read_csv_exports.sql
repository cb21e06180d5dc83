WITH records AS {{ csv_records }}, bound AS (
    SELECT body.file_id,
           body.record_no,
           [nullif(body.fields[list_position(header.fields, wanted)], '')
            FOR wanted IN ['employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department',
                           'salary', 'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status']] AS v
    FROM records AS body
    JOIN records AS header ON header.file_id = body.file_id AND header.record_no = 0
    WHERE body.record_no > 0
)
SELECT file_id, record_no, v[1] AS employee_id, v[2] AS first_name, v[3] AS last_name, v[4] AS email,
       v[5] AS hire_date, v[6] AS job_title, v[7] AS department, v[8] AS salary, v[9] AS manager_id, v[10] AS address,
       v[11] AS city, v[12] AS state, v[13] AS zip_code, v[14] AS birth_date, v[15] AS status
FROM bound
