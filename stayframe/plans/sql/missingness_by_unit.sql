-- uses: sepsis_cohort, feature_cells, candidate_columns
SELECT coalesce(c.first_careunit, 'null') AS first_careunit, feature_name, count(*) AS stay_count,
       count(*) - count(value) AS missing_count, (count(*) - count(value)) / count(*) AS missing_rate,
       any_value(gaps / stays) AS cohort_rate,
       (count(*) - count(value)) * 10 >= count(*) * 7 AND NOT any_value(dropped) AS hidden_gap
FROM feature_cells JOIN sepsis_cohort c USING (stay_id) JOIN candidate_columns ON column_name = feature_name
GROUP BY 1, 2
