-- uses: sepsis_cohort, window_readings
WITH worst AS (
    SELECT stay_id,
           min(value) FILTER (source = 'lab' AND feature_name = 'platelets') AS platelets,
           max(value) FILTER (source = 'lab' AND feature_name = 'bilirubin_total') AS bilirubin,
           max(value) FILTER (source = 'lab' AND feature_name = 'creatinine') AS creatinine,
           min(value) FILTER (source = 'chart' AND feature_name = 'mean_arterial_pressure') AS pressure,
           max(value) FILTER (source = 'chart' AND feature_name = 'sofa_score') AS charted_score
    FROM sepsis_cohort LEFT JOIN window_readings USING (stay_id)
    GROUP BY ALL
)
SELECT stay_id,
       CASE WHEN platelets < 20 THEN 4 WHEN platelets < 50 THEN 3 WHEN platelets < 100 THEN 2
            WHEN platelets < 150 THEN 1 WHEN platelets >= 150 THEN 0 END AS clotting,
       CASE WHEN bilirubin >= 12 THEN 4 WHEN bilirubin >= 6 THEN 3 WHEN bilirubin >= 2 THEN 2
            WHEN bilirubin >= 1.2 THEN 1 WHEN bilirubin < 1.2 THEN 0 END AS liver,
       CASE WHEN creatinine >= 5 THEN 4 WHEN creatinine >= 3.5 THEN 3 WHEN creatinine >= 2 THEN 2
            WHEN creatinine >= 1.2 THEN 1 WHEN creatinine < 1.2 THEN 0 END AS kidney,
       (pressure < 70)::INTEGER AS circulation,
       list_sum([clotting, liver, kidney, circulation])::INTEGER AS total_score,
       charted_score
FROM worst
