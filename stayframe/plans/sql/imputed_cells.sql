-- uses: candidate_cells, imputation_values
SELECT stay_id, column_name, fill_number AS num_value, fill_text AS text_value
FROM candidate_cells c JOIN imputation_values USING (column_name)
WHERE c.num_value IS NULL AND c.text_value IS NULL
