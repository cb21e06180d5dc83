WITH employees AS {{ enriched_employees }}
SELECT * FROM {{ department_figures }} ORDER BY headcount DESC, department
