-- A row's broken limits are listed in the order of its table's columns.
WITH problems AS (
    SELECT table_name, row_key,
        string_agg(column_name || ': ' || rule, ', ' ORDER BY ordinal_position, rule DESC)
            AS problem
    FROM @row_violations JOIN information_schema.columns USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, row_key, coalesce(problem, outcome) AS problem
FROM @parts/import_outcomes LEFT JOIN problems USING (table_name, row_key)
WHERE outcome != 'imported'
