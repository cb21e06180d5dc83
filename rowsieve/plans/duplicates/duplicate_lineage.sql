SELECT row_no, nullif(by_id, row_no) AS first_by_id, nullif(by_email, row_no) AS first_by_email
FROM {{ first_holders }}
WHERE by_id < row_no OR by_email < row_no
