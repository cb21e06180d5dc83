SELECT row_no, employee_id, email, hire_date FROM {{ judged_records }} WHERE outcome = 'undecided'
