-- For every raw record, the lowest row_no with its id and with its email. Blank values have no holder.
SELECT row_no,
       CASE WHEN trim(employee_id, ' ') <> '' THEN min(row_no) OVER (PARTITION BY employee_id) END AS by_id,
       CASE WHEN trim(email, ' ') <> '' THEN min(row_no) OVER (PARTITION BY lower(trim(email, ' '))) END AS by_email
FROM employees_raw
