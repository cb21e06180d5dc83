-- Every raw record with its rule flags, its hire date as read, and its outcome, as of 2026-01-01.
WITH flagged AS (
    SELECT *,
           TRY_CAST(regexp_extract(trim(hire_date, ' '), '^(\d{4}-\d\d?-\d\d?)', 1) AS date) AS leading_date,
           CASE WHEN year(leading_date) > 0 THEN leading_date END AS hired_on,
           list_contains(
               [trim(coalesce(v, ''), ' ') FOR v IN [employee_id, first_name, last_name, email, hire_date]], ''
           ) AS missing_critical,
           row_number() OVER (PARTITION BY employee_id ORDER BY row_no) > 1 AS repeated_id,
           row_number() OVER (PARTITION BY lower(trim(email, ' ')) ORDER BY row_no) > 1 AS repeated_email,
           NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS invalid_email
    FROM employees_raw
)
SELECT *,
       repeated_id OR repeated_email AS is_duplicate,
       hired_on > DATE '2026-01-01' AS future_hire_date,
       CASE WHEN missing_critical THEN 'Missing critical field'
            WHEN is_duplicate THEN 'Duplicate employee_id or email'
            WHEN invalid_email THEN 'Invalid email format'
            WHEN future_hire_date THEN 'Future hire date'
            WHEN hired_on IS NULL THEN 'undecided'
            ELSE 'clean' END AS outcome
FROM flagged
