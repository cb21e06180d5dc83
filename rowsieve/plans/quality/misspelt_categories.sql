WITH spellings AS (
    SELECT column_name,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(cell, ' ')), ' ')], ' ')
               AS value,
           count(*) AS records
    FROM {{ raw_cells }}
    WHERE column_name IN ('department', 'job_title', 'status') AND cell IS NOT NULL
    GROUP BY ALL
), pairs AS (
    -- DuckDB counts edits in bytes, so the characters of each pair are first renamed to single bytes.
    SELECT rare.*,
           common.value AS suggestion,
           common.records AS suggestion_records,
           array_to_string(list_distinct(string_split(lower(rare.value || common.value), '')), '') AS alphabet,
           array_to_string([chr(CAST(code AS int)) FOR code IN range(1, 128)], '') AS bytes
    FROM spellings AS rare
    JOIN spellings AS common ON common.column_name = rare.column_name AND common.records >= 20 * rare.records
)
SELECT * EXCLUDE (alphabet, bytes),
       CAST(levenshtein(translate(lower(value), alphabet, bytes), translate(lower(suggestion), alphabet, bytes)) AS int)
           AS edits
FROM pairs
WHERE edits <= 2 AND 3 * edits <= length(suggestion)
QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY edits, -suggestion_records, suggestion) = 1
