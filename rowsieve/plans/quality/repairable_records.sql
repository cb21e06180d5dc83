WITH tidied AS (
    SELECT *,
           regexp_replace(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '@+', '@', 'g') AS tidy_email,
           '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}' AS pattern,
           regexp_extract(hire_date, '^ *(\d{8}|\d\d?/\d\d?/\d{4}) *$', 1) AS other_date,
           list_distinct([try_strptime(other_date, '%Y%m%d'),
                          try_strptime(other_date, '%d/%m/%Y'),
                          try_strptime(other_date, '%m/%d/%Y')]) AS readings
    FROM employees_raw
), domains AS (
    SELECT lower(split_part(tidy_email, '@', 2)) AS domain, count(*) AS records
    FROM tidied
    WHERE regexp_full_match(tidy_email, pattern)
    GROUP BY domain
), located AS (
    SELECT *,
           (SELECT arg_max(length(domain), records)
            FROM domains
            WHERE ends_with(lower(tidy_email[2:]), domain) AND NOT ends_with(lower(tidy_email), '.' || domain)
            HAVING max(records) >= 10 * (sum(records) - max(records))) AS ending
    FROM tidied
), guessed AS (
    SELECT *,
           CASE WHEN tidy_email LIKE '%@%' THEN tidy_email
                ELSE left(tidy_email, -ending) || '@' || right(tidy_email, ending) END AS guess
    FROM located
), mended AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(guess, pattern) THEN guess ELSE email END AS email,
               CASE WHEN len(readings) = 1 THEN strftime(readings[1], '%Y-%m-%d') ELSE hire_date END AS hire_date
           ),
           email AS sent_email,
           hire_date AS sent_hire_date
    FROM guessed
)
SELECT row_no, sent_email, email, sent_hire_date, hire_date, outcome
FROM (WITH employees_raw AS (FROM mended) FROM {{ judged_records }})
WHERE email <> sent_email OR hire_date <> sent_hire_date
