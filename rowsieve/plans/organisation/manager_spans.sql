SELECT staff.manager_id,
       count(*) AS direct_reports,
       boss.employee_id IS NOT NULL AS manager_known,
       boss.status AS manager_status,
       (boss.manager_id = boss.employee_id) IS TRUE AS self_managed
FROM employees_stored AS staff LEFT JOIN employees_stored AS boss ON boss.employee_id = staff.manager_id
WHERE staff.manager_id IS NOT NULL
GROUP BY ALL
