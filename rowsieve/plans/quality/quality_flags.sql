SELECT row_no, missing_critical, repeated_id, repeated_email, is_duplicate, invalid_email, future_hire_date
FROM {{ judged_records }}
