WITH names AS (
    SELECT unnest(['employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary',
                   'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status']) AS column_name
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS holders FROM {{ raw_cells }}
)
SELECT column_name,
       count(row_no) - count(cell) AS null_values,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_values,
       count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_values,
       count(DISTINCT cell) AS distinct_values,
       CAST(max(length(cell)) AS int) AS max_length,
       first(cell ORDER BY holders DESC, cell) AS top_value,
       coalesce(max(holders), 0) AS top_count
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
