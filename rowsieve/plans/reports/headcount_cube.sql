SELECT department,
       salary_band,
       status,
       grouping(department) = 1 AS all_departments,
       grouping(salary_band) = 1 AS all_bands,
       grouping(status) = 1 AS all_statuses,
       count(*) AS headcount,
       CAST(sum(salary) AS decimal(20, 2)) AS salary_total,
       CAST((CAST(abs(salary_total) * 200 AS hugeint) + count(salary)) // (2 * count(salary))
            * sign(salary_total) * 0.01 AS decimal(10, 2)) AS avg_salary
FROM {{ enriched_employees }}
GROUP BY CUBE (department, salary_band, status)
HAVING count(*) > 0
