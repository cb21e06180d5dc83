SELECT source_system,
       CAST(exported_at AS date) AS export_day,
       count(*) AS records,
       count(*) FILTER (outcome = 'Missing critical field') AS missing,
       count(*) FILTER (outcome = 'Duplicate employee_id or email') AS duplicate,
       count(*) FILTER (outcome = 'Invalid email format') AS bad_email,
       count(*) FILTER (outcome = 'Future hire date') AS future,
       CAST((20000 * (missing + duplicate + bad_email + future) + records) // (2 * records) * 0.01 AS decimal(5, 2))
           AS reject_pct
FROM {{ judged_records }}
GROUP BY 1, 2
