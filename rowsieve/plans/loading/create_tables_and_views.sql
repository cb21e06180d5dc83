WITH tables (table_name, names, table_rows) AS (
    SELECT 'employees_clean',
           ['employee_id', 'first_name', 'last_name', 'full_name', 'email', 'email_domain', 'hire_date', 'job_title',
            'department', 'salary', 'salary_band', 'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date',
            'age', 'tenure_years', 'status', 'created_at', 'updated_at'],
           count(*)
    FROM employees_stored
    UNION ALL
    SELECT 'employees_rejected', ['reject_id', 'raw_data', 'reject_reason', 'rejected_at'], count(*) FROM reject_archive
), listed AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place, table_rows FROM tables
)
SELECT table_name,
       column_name,
       CAST(place AS int) AS column_no,
       CASE WHEN ends_with(column_name, '_id') THEN 'bigint'
            WHEN ends_with(column_name, '_date') THEN 'date'
            WHEN ends_with(column_name, '_at') THEN 'timestamp_ntz'
            WHEN column_name = 'salary' THEN 'decimal(10,2)'
            WHEN column_name = 'tenure_years' THEN 'decimal(3,1)'
            WHEN column_name = 'age' THEN 'int'
            ELSE 'string' END AS data_type,
       table_rows
FROM listed
