WITH paid AS (
    SELECT employee_id, lower(trim(job_title, ' ')) AS title, salary
    FROM employees_stored
    WHERE salary IS NOT NULL AND job_title IS NOT NULL
), quartiles AS (
    SELECT title,
           list(salary ORDER BY salary)[(count(*) + 3) // 4] AS q1,
           list(salary ORDER BY salary)[(3 * count(*) + 3) // 4] AS q3
    FROM paid
    GROUP BY title
)
SELECT employee_id, title, salary, q1, q3, CASE WHEN salary < q1 THEN 'low' ELSE 'high' END AS side
FROM paid JOIN quartiles USING (title)
WHERE salary NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
