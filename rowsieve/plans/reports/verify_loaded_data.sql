SELECT count(*) AS total_clean,
       (SELECT count(*) FROM reject_archive) AS total_rejected,
       count(*) FILTER (hire_date > DATE '2026-01-01') AS future_hires,
       count(DISTINCT employee_id) FILTER (holders > 1) AS repeated_ids,
       min(age) AS min_age,
       max(age) AS max_age,
       CAST(round(sum(age) / count(age)) AS int) AS avg_age,
       min(tenure_years) AS min_tenure,
       max(tenure_years) AS max_tenure,
       CAST(round(sum(tenure_years) * 10 / count(tenure_years)) / 10 AS decimal(3, 1)) AS avg_tenure
FROM (SELECT *, count(*) OVER (PARTITION BY employee_id) AS holders FROM {{ enriched_employees }})
