SELECT employee_id,
       arg_min(
           nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no, source_system, exported_at, employee_id)), '^ +$', ''), ''),
           row_no
       ),
       count(*) AS records,
       min(row_no) AS first_row_no
FROM employees_raw
WHERE trim(employee_id, ' ') <> ''
GROUP BY employee_id
