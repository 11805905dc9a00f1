-- uses: sepsis_cohort, feature_cells, candidate_columns
WITH gap_lists AS (
    SELECT stay_id, string_agg(feature_name, ',' ORDER BY feature_name) AS names, count(*) AS features
    FROM feature_cells JOIN candidate_columns ON column_name = feature_name
    WHERE value IS NULL AND NOT dropped
    GROUP BY ALL
)
SELECT coalesce(names, '') AS pattern, coalesce(features, 0)::INTEGER AS missing_features, count(*) AS stay_count,
       count(DISTINCT subject_id) AS patient_count, count(*) FILTER (hospital_expire_flag = 1) AS death_count,
       count(*) / (SELECT count(*) FROM sepsis_cohort) AS stay_share
FROM sepsis_cohort LEFT JOIN gap_lists USING (stay_id)
GROUP BY 1, 2
