WITH offered AS (
    SELECT first_name, last_name, email, job_title, department, city, state, zip_code,
           concat_ws(' ', first_name, last_name) AS full_name,
           regexp_extract(email, '(?s)@(.*)', 1) AS email_domain
    FROM employees_staged
), lengths AS (
    SELECT column_name, length(rtrim(cell, ' ')) AS characters
    FROM offered UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), limits (column_name, max_length) AS (
    SELECT unnest(['first_name', 'last_name', 'email_domain', 'department', 'city']), 50
    UNION ALL SELECT unnest(['full_name', 'email', 'job_title']), 100
    UNION ALL VALUES ('state', 2), ('zip_code', 10)
)
SELECT 'length' AS check_name,
       column_name,
       count(*) FILTER (characters > max_length) AS violations,
       CAST(max(characters) AS int) AS longest
FROM limits LEFT JOIN lengths USING (column_name)
GROUP BY column_name
