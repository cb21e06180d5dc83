SELECT typed.employee_id, count(DISTINCT raw.employee_id) AS spellings, count(*) AS records, min(row_no) AS first_row_no
FROM {{ standardised_records }} AS typed JOIN employees_raw AS raw USING (row_no)
WHERE typed.employee_id IS NOT NULL
GROUP BY typed.employee_id
HAVING spellings > 1
