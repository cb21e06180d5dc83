SELECT row_no,
       CASE WHEN (SELECT min(row_no) FROM employees_raw) >= 1 THEN row_no
            ELSE row_number() OVER (ORDER BY row_no) END AS reject_id,
       concat_ws('|', employee_id, first_name, last_name, email, hire_date, job_title, department, salary, manager_id,
                 address, city, state, zip_code, birth_date, status) AS raw_data,
       outcome AS reject_reason,
       TIMESTAMP '2026-01-01 00:00:00' AS rejected_at
FROM {{ judged_records }}
WHERE outcome NOT IN ('clean', 'undecided')
