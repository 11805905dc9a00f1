-- uses: candidate_cells, imputation_values
SELECT column_name, any_value(filled_count) / count(*) AS filled_share,
       avg(num_value) AS observed_mean, avg(coalesce(num_value, fill_number)) AS imputed_mean,
       stddev_pop(num_value) AS observed_deviation, stddev_pop(coalesce(num_value, fill_number)) AS imputed_deviation
FROM candidate_cells JOIN imputation_values USING (column_name)
WHERE kind = 'numeric'
GROUP BY column_name
