SELECT employee_id, full_name, email_domain, salary_band, age, tenure_years FROM {{ enriched_employees }}
