-- uses: sepsis_cohort, candidate_cells, candidate_columns
WITH cells AS (
    SELECT c.*, coalesce(intime < TIMESTAMP '2154-01-01', false) AS fitted,
           num_value IS NULL AND text_value IS NULL AS was_missing
    FROM candidate_cells c JOIN sepsis_cohort USING (stay_id)
),
fills AS (
    SELECT column_name, median(num_value) AS fill
    FROM cells
    WHERE fitted
    GROUP BY ALL
    HAVING count(*) FILTER (was_missing) * 10 < count(*) * 7
)
SELECT stay_id, column_name, fitted, was_missing, coalesce(num_value, fill) AS num_value,
       if(is_text, coalesce(text_value, 'null'), NULL) AS text_value
FROM cells JOIN fills USING (column_name) JOIN candidate_columns USING (column_name)
