WITH employees AS {{ clean_and_load }}
SELECT * FROM {{ department_figures }} ORDER BY headcount DESC, department
