SELECT column_name,
       regexp_replace(regexp_replace(cell, '[A-Za-z]+', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS records,
       arg_min(cell, row_no) AS example
FROM {{ raw_cells }}
WHERE cell IS NOT NULL
  AND column_name IN ('employee_id', 'manager_id', 'hire_date', 'birth_date', 'salary', 'state', 'zip_code')
GROUP BY ALL
