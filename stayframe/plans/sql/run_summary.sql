-- uses: sepsis_cohort, candidate_columns, feature_suppliers
SELECT 'v1' AS preprocessing_version, 'v1' AS filtered_version,
       count(DISTINCT subject_id) AS sepsis_patients, count(DISTINCT stay_id) AS sepsis_stays, count(*)
           AS retained_rows,
       if(count(*) = 0, 20, 3 + (SELECT count(*) FROM candidate_columns WHERE NOT dropped)) AS retained_columns,
       coalesce((SELECT list(column_name ORDER BY section, column_name) FROM candidate_columns WHERE dropped), [])
           AS dropped_columns_missing_threshold,
       0.7::DOUBLE AS missing_threshold,
       (SELECT count(*) FROM feature_suppliers) AS feature_count_before_filter
FROM sepsis_cohort
