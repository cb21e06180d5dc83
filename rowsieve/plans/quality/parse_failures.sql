WITH nulls AS (
    SELECT *
    FROM (
        SELECT row_no, COLUMNS(['employee_id', 'manager_id', 'salary', 'hire_date', 'birth_date']) IS NULL
        FROM {{ standardised_records }}
    ) UNPIVOT (became_null FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT row_no, column_name, cell AS raw_value
FROM {{ raw_cells }} JOIN nulls USING (row_no, column_name)
WHERE became_null AND trim(cell, ' ') <> ''
