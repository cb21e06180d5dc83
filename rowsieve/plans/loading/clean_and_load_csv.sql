-- The records of the CSV files take the place of the raw export.
WITH employees_raw AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_no, * FROM {{ read_csv_exports }}
)
SELECT * FROM {{ clean_and_load }}
