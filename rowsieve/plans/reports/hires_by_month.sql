SELECT department,
       CAST(date_trunc('month', hire_date) AS date) AS hire_month,
       count(*) AS hires,
       count(*) FILTER (status = 'Active') AS still_active,
       CAST(sum(count(*)) OVER (PARTITION BY department ORDER BY hire_month) AS bigint) AS hires_to_date
FROM employees_stored
GROUP BY department, hire_month
