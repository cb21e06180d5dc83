WITH postponed AS (
    SELECT reject_id, string_split(raw_data, '|') AS pieces FROM reject_archive WHERE reject_reason = 'Future hire date'
), latest AS (
    SELECT pieces[1] AS employee_id,
           reject_id,
           lower(pieces[4]) AS email,
           TRY_CAST(regexp_extract(trim(pieces[5], ' '), '^(\d{4}-\d\d?-\d\d?)', 1) AS date) AS leading_date,
           CASE WHEN year(leading_date) > 0 THEN leading_date END AS hire_date
    FROM postponed
    WHERE len(pieces) >= 5
    QUALIFY reject_id = max(reject_id) OVER (PARTITION BY pieces[1])
)
SELECT * EXCLUDE (leading_date),
       CASE WHEN email IN (SELECT email FROM employees_stored) THEN 'loaded'
            WHEN hire_date IS NULL THEN 'unreadable'
            WHEN hire_date <= DATE '2026-01-01' THEN 'due'
            ELSE 'waiting' END AS outcome
FROM latest
