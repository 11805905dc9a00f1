-- uses: event_rows, feature_catalog, sepsis_cohort, lab_features
WITH latest AS (
    SELECT stay_id, feature_name, intime, charttime, value
    FROM event_rows JOIN feature_catalog USING (source, itemid) JOIN sepsis_cohort USING (subject_id)
    WHERE source = 'lab' AND value IS NOT NULL AND charttime < intime AND charttime >= intime - INTERVAL 30 DAYS
    QUALIFY charttime = max(charttime) OVER (PARTITION BY stay_id, feature_name)
)
SELECT stay_id, feature_name, charttime AS baseline_time, avg(value) AS baseline_value,
       epoch(intime - charttime) / 3600 AS hours_before, mean_value AS first_day_mean
FROM latest LEFT JOIN lab_features USING (stay_id, feature_name)
GROUP BY ALL
