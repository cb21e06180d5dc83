WITH events AS (
    SELECT employee_id, changed_at, change_id,
           CASE WHEN change_type IS DISTINCT FROM 'delete' THEN
               [first_name, last_name, email, hire_date::text, job_title, department, salary::text, manager_id::text,
                address, city, state, zip_code, birth_date::text, status] END AS new_values
    FROM (SELECT DISTINCT * FROM employee_changes UNION ALL BY NAME SELECT * FROM employees_stored)
), followed AS (
    SELECT *,
           lag(new_values) OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id) AS old_values,
           ['first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary', 'manager_id',
            'address', 'city', 'state', 'zip_code', 'birth_date', 'status'] AS names
    FROM events
), compared AS (
    SELECT *, [names[i] FOR i IN range(1, 15) IF old_values[i] IS DISTINCT FROM new_values[i]] AS differing
    FROM followed
)
SELECT change_id,
       employee_id,
       CASE WHEN new_values IS NULL THEN if(old_values IS NULL, 'delete_unknown', 'delete')
            WHEN old_values IS NULL THEN 'insert'
            ELSE if(len(differing) > 0, 'update', 'nothing') END AS effect,
       CASE WHEN effect = 'update' THEN array_to_string(differing, ',') END AS changed_columns
FROM compared
WHERE change_id IS NOT NULL
