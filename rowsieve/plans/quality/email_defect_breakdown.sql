SELECT source_system,
       CASE WHEN coalesce(trim(email, ' '), '') = '' THEN 'missing'
            WHEN regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'none'
            WHEN regexp_full_match(email, ' *[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,} *') THEN 'padded'
            WHEN email NOT LIKE '%@%' THEN 'no_at'
            WHEN email LIKE '%@%@%' THEN 'many_at'
            WHEN rtrim(email, ' ') LIKE '%@' THEN 'no_domain'
            ELSE 'other' END AS defect,
       count(*) AS records
FROM employees_raw
GROUP BY ALL
