-- Every raw record typed, standardised and enriched, with its outcome, as of 2026-01-01.
WITH typed AS (
    SELECT row_no,
           outcome,
           TRY_CAST(
               regexp_extract(trim(COLUMNS('^(employee|manager)_id$'), ' '), '^([+-]?\d+)(\.\d*)?$', 1) AS bigint
           ),
           array_to_string(
               list_transform(
                   string_split(lower(trim(COLUMNS('^(first_name|last_name|department|status)$'), ' ')), ' '),
                   lambda word: upper(word[1]) || word[2:]
               ),
               ' '
           ),
           lower(trim(email, ' ')) AS email,
           hired_on AS hire_date,
           TRY_CAST(regexp_extract(trim(birth_date, ' '), '^(\d{4}-\d\d?-\d\d?)', 1) AS date) AS born_on,
           regexp_replace(salary, '[$,[:space:]]', '', 'g') AS amount,
           TRY_CAST(regexp_extract(amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS decimal(10, 2)) AS salary,
           job_title, address, city, state, zip_code
    FROM {{ judged_records }}
)
SELECT *,
       CASE WHEN year(born_on) > 0 THEN born_on END AS birth_date,
       first_name || ' ' || last_name AS full_name,
       split_part(email, '@', 2) AS email_domain,
       CASE WHEN salary < 50000 THEN 'Junior' WHEN salary <= 80000 THEN 'Mid' ELSE 'Senior' END AS salary_band,
       CAST(floor((DATE '2026-01-01' - birth_date) / 365.25) AS int) AS age,
       TRY_CAST(round((DATE '2026-01-01' - hire_date) / 365.25, 1) AS decimal(3, 1)) AS tenure_years
FROM typed
