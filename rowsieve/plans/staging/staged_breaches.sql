-- One row per staged row and constraint that it breaks. "in_batch" tells whether it also does so within its batch.
WITH cells AS (
    SELECT *,
           row_number() OVER (PARTITION BY column_name, cell ORDER BY stage_id) AS overall_place,
           row_number() OVER (PARTITION BY column_name, cell, batch_id ORDER BY stage_id) AS batch_place
    FROM (SELECT stage_id, batch_id, CAST(COLUMNS(* EXCLUDE (stage_id, batch_id)) AS varchar) FROM employees_staged)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stage_id, batch_id))))
)
SELECT stage_id, 'not_null' AS check_name, column_name, batch_id, true AS in_batch
FROM cells
WHERE column_name IN ('employee_id', 'first_name', 'last_name', 'email', 'hire_date') AND cell IS NULL
UNION ALL
SELECT stage_id, 'unique', column_name, batch_id, batch_place > 1
FROM cells
WHERE column_name IN ('employee_id', 'email') AND cell IS NOT NULL AND overall_place > 1
UNION ALL
SELECT stage_id, 'length', column_name, batch_id, true
FROM cells
WHERE length(rtrim(cell, ' ')) > CASE WHEN column_name IN ('first_name', 'last_name', 'department', 'city') THEN 50
                                      WHEN column_name IN ('email', 'job_title') THEN 100
                                      WHEN column_name = 'state' THEN 2
                                      WHEN column_name = 'zip_code' THEN 10 END
