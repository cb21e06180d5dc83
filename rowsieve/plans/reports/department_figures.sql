-- Headcount, pay and tenure per department of "employees". Means are rounded in whole cents and tenths.
WITH totals AS (
    SELECT department,
           count(*) AS headcount,
           min(salary) AS min_salary,
           max(salary) AS max_salary,
           CAST(sum(salary) * 100 AS hugeint) AS cents,
           count(salary) AS salaries,
           CAST(sum(tenure_years) * 10 AS hugeint) AS tenths,
           count(tenure_years) AS tenures
    FROM employees
    GROUP BY department
)
SELECT department,
       headcount,
       CAST(sign(cents) * ((2 * abs(cents) + salaries) // (2 * salaries)) * 0.01 AS decimal(10, 2)) AS avg_salary,
       min_salary,
       max_salary,
       CAST(sign(tenths) * ((2 * abs(tenths) + tenures) // (2 * tenures)) * 0.1 AS decimal(3, 1)) AS avg_tenure_years
FROM totals
