WITH loaded AS (
    SELECT 'clean' AS table_name, count(*) AS row_count, sum(salary) AS salary_total FROM {{ clean_and_load }}
    UNION ALL
    SELECT 'rejected', count(*), NULL FROM {{ load_rejected_records }}
), states AS (
    SELECT *, unnest(['loaded', 'undone']) AS state FROM loaded
    UNION ALL
    SELECT 'clean', count(*), sum(salary), 'restored' FROM employees_stored
    UNION ALL
    SELECT 'rejected', count(*), NULL, 'restored' FROM reject_archive
)
SELECT table_name, state, row_count, CAST(salary_total AS decimal(20, 2)) AS salary_total FROM states
