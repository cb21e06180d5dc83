WITH employees AS (SELECT department, salary, NULL AS tenure_years FROM {{ merge_employee_changes }})
SELECT * EXCLUDE (avg_tenure_years) FROM {{ department_figures }}
