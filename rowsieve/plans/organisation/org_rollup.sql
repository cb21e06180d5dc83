WITH RECURSIVE above (member, boss) AS (
    SELECT employee_id, manager_id FROM employees_stored
    UNION
    SELECT member, manager_id FROM above JOIN employees_stored ON employee_id = boss
)
SELECT boss AS employee_id,
       count(*) FILTER (manager_id = boss) AS direct_reports,
       count(*) AS team_size,
       CAST(coalesce(sum(salary), 0) AS decimal(20, 2)) AS team_salary
FROM above JOIN employees_stored ON employee_id = member
WHERE boss <> member AND boss IN (SELECT employee_id FROM employees_stored)
GROUP BY boss
