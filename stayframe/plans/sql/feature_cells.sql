-- One row per cohort stay and observed feature, with or without a value.
-- uses: sepsis_cohort, feature_suppliers, feature_means
SELECT stay_id, feature_name, source, mean_value AS value
FROM (SELECT stay_id, unnest((SELECT list(feature_name) FROM feature_suppliers)) AS feature_name FROM sepsis_cohort)
JOIN feature_suppliers USING (feature_name)
LEFT JOIN feature_means USING (stay_id, feature_name, source)
