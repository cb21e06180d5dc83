-- The stored employees with their derived columns, as of 2026-01-01.
SELECT *,
       first_name || ' ' || last_name AS full_name,
       regexp_extract(email, '(?s)@(.*)', 1) AS email_domain,
       CASE WHEN salary < 50000 THEN 'Junior' WHEN salary <= 80000 THEN 'Mid' ELSE 'Senior' END AS salary_band,
       CAST(floor((DATE '2026-01-01' - birth_date) / 365.25) AS int) AS age,
       TRY_CAST(round((DATE '2026-01-01' - hire_date) / 365.25, 1) AS decimal(3, 1)) AS tenure_years
FROM employees_stored
