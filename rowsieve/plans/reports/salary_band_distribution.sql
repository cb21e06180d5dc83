SELECT salary_band,
       count(*) AS employee_count,
       CAST((20000 * count(*) + everyone) // (2 * everyone) * 0.01 AS decimal(5, 2)) AS percentage
FROM (SELECT salary_band, count(*) OVER () AS everyone FROM {{ enriched_employees }})
GROUP BY salary_band, everyone
ORDER BY salary_band
