-- The first clean record of each readable id.
SELECT *
FROM {{ standardised_records }}
WHERE outcome = 'clean' AND employee_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY employee_id)
