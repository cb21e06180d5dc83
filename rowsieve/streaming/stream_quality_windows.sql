SELECT source_system,
       date_trunc('hour', exported_at) AS window_start,
       count(*) AS records,
       count(*) FILTER (missing_critical) AS missing,
       count(*) FILTER (NOT missing_critical AND invalid_email) AS bad_email,
       count(*) FILTER (NOT missing_critical AND NOT invalid_email AND future_hire_date) AS future
FROM {{ judged_records }}
WHERE exported_at IS NOT NULL
GROUP BY ALL
