SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, source_system, exported_at)), '') FROM employees_raw
