WITH staged AS (
    SELECT salary, stage_id IN (SELECT stage_id FROM {{ staged_breaches }}) AS breaching FROM employees_staged
), after_first AS (
    SELECT salary FROM employees_stored WHERE EXISTS (FROM staged WHERE breaching)
    UNION ALL
    SELECT salary FROM staged WHERE NOT EXISTS (FROM staged WHERE breaching)
)
SELECT 1 AS attempt,
       count(*) AS offered_rows,
       count(*) FILTER (breaching) AS breaching_rows,
       count(*) FILTER (breaching) = 0 AS loaded,
       (SELECT count(*) FROM after_first) AS table_rows,
       (SELECT CAST(coalesce(sum(salary), 0) AS decimal(20, 2)) FROM after_first) AS salary_total
FROM staged
UNION ALL
SELECT 2, count(*), 0, true, count(*), CAST(coalesce(sum(salary), 0) AS decimal(20, 2)) FROM staged WHERE NOT breaching
