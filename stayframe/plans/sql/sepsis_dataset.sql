-- uses: sepsis_cohort, candidate_cells, candidate_columns
WITH kept AS (
    SELECT *, (3 + row_number() OVER (ORDER BY section, column_name))::INTEGER AS column_no
    FROM candidate_columns
    WHERE NOT dropped
)
SELECT stay_id, subject_id, hadm_id, column_name, column_no, coalesce(num_value, middle) AS num_value,
       if(is_text, coalesce(text_value, 'null'), NULL) AS text_value
FROM candidate_cells JOIN kept USING (column_name) JOIN sepsis_cohort USING (stay_id)
