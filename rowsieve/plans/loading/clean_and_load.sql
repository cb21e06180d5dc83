SELECT employee_id, first_name, last_name, full_name, email, email_domain, hire_date, job_title, department, salary,
       salary_band, manager_id, address, city, state, zip_code, birth_date, age, tenure_years, status
FROM {{ standardised_records }}
WHERE outcome = 'clean'
