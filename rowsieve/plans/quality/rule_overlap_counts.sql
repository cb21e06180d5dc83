SELECT missing_critical,
       is_duplicate,
       invalid_email IS TRUE AS invalid_email,
       future_hire_date IS TRUE AS future_hire_date,
       count(*) AS records
FROM {{ judged_records }}
GROUP BY 1, 2, 3, 4
