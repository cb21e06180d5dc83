SELECT employee_id,
       CASE WHEN held.employee_id IS NULL THEN 'added'
            WHEN sent.employee_id IS NULL THEN 'removed'
            WHEN sent.salary IS DISTINCT FROM held.salary
              OR sent.hire_date IS DISTINCT FROM held.hire_date
              OR lower(sent.department) IS DISTINCT FROM lower(trim(held.department, ' '))
              OR lower(sent.status) IS DISTINCT FROM lower(trim(held.status, ' '))
            THEN 'changed'
            ELSE 'unchanged' END AS outcome,
       held.salary AS old_salary,
       sent.salary AS new_salary
FROM {{ mergeable_export }} AS sent FULL JOIN employees_stored AS held USING (employee_id)
