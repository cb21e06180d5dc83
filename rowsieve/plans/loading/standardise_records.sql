SELECT row_no, employee_id, first_name, last_name, email, hire_date, department, salary, salary_band, manager_id,
       birth_date, age, tenure_years, status
FROM {{ standardised_records }}
