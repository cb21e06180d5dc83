WITH spellings AS (
    SELECT column_name,
           cell AS raw_value,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(cell, ' ')), ' ')], ' ')
               AS standard_value,
           count(*) AS records
    FROM {{ raw_cells }}
    WHERE column_name IN ('department', 'status') AND cell IS NOT NULL
    GROUP BY column_name, cell
)
SELECT *, CAST((20000 * records + sum(records) OVER merged) // (2 * sum(records) OVER merged) * 0.01 AS decimal(5, 2))
              AS share_pct
FROM spellings
WINDOW merged AS (PARTITION BY column_name, standard_value)
