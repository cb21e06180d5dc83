WITH final_rows AS (
    SELECT department, true AS replaced, salary FROM employees_staged
    UNION ALL
    SELECT department, false, salary
    FROM employees_stored AS held
    WHERE NOT EXISTS (FROM employees_staged AS sent WHERE sent.department IS NOT DISTINCT FROM held.department)
)
SELECT department, replaced, count(*) AS row_count, CAST(coalesce(sum(salary), 0) AS decimal(20, 2)) AS salary_total
FROM final_rows
GROUP BY ALL
