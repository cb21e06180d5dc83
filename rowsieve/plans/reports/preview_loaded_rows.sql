SELECT employee_id, full_name, email, email_domain, salary, salary_band, age, tenure_years, department, status
FROM {{ enriched_employees }}
ORDER BY employee_id
LIMIT 10
