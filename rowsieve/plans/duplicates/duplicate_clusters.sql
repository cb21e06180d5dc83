WITH RECURSIVE links AS (
    SELECT row_no AS a, unnest([by_id, by_email]) AS b FROM {{ first_holders }}
), neighbours AS (
    SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b
), reached (row_no, start) AS (
    -- The lowest record of a cluster is among those that have no lower neighbour.
    SELECT row_no, row_no FROM employees_raw WHERE row_no NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, start FROM reached JOIN neighbours ON a = row_no WHERE b > start
), labelled AS (
    SELECT row_no, min(start) AS cluster_id FROM reached GROUP BY row_no
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
