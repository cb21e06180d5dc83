SELECT merged.email,
       employee_id,
       merged.email IS DISTINCT FROM held.email AS is_new,
       count(merged.email) OVER (PARTITION BY merged.email) AS holders
FROM {{ merge_employee_changes }} AS merged LEFT JOIN employees_stored AS held USING (employee_id)
QUALIFY holders > 1
