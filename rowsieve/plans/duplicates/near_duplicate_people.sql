WITH people AS (
    SELECT employee_id, birth_date, zip_code, lower(first_name || ' ' || last_name) AS name FROM employees_stored
), pairs AS (
    -- DuckDB counts edits in bytes, so the characters of each pair are first renamed to single bytes.
    SELECT a.employee_id AS id_a,
           b.employee_id AS id_b,
           a.name AS name_a,
           b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
           array_to_string([chr(CAST(code AS int)) FOR code IN range(1, 128)], '') AS bytes
    FROM people AS a JOIN people AS b USING (birth_date, zip_code)
    WHERE a.employee_id < b.employee_id
)
SELECT id_a,
       id_b,
       CAST(levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes)) AS int) AS edits
FROM pairs
WHERE edits <= 2
