-- One row per raw record and field.
SELECT row_no, column_name, cell
FROM employees_raw
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, source_system, exported_at))))
