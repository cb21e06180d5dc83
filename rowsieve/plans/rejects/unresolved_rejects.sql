SELECT TRY_CAST(regexp_extract(raw_data, '^ *([+-]?\d+)(\.\d*)? *(\||$)', 1) AS bigint) AS employee_id,
       count(*) AS rejections,
       max(rejected_at) AS last_rejected_at,
       last(reject_reason ORDER BY rejected_at NULLS FIRST, reject_id) AS last_reason
FROM (SELECT *, string_split(raw_data, '|') AS pieces FROM reject_archive)
WHERE reject_reason IN ('Duplicate employee_id or email', 'Invalid email format', 'Future hire date')
   OR contains(array_to_string(pieces[2:4], ''), '@')
   OR list_max([year(TRY_CAST(regexp_extract(piece, '^ *(\d{4}-\d\d?-\d\d?)', 1) AS date))
                FOR piece IN pieces[2:greatest(0, least(5, len(pieces) - 2))]]) > 0
GROUP BY 1
HAVING employee_id IS NOT NULL AND employee_id NOT IN (SELECT held.employee_id FROM employees_stored AS held)
