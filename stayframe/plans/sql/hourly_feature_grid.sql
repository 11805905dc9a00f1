-- uses: window_readings, sepsis_cohort
WITH hourly AS (
    SELECT stay_id, source, feature_name, least(floor(epoch(charttime - intime) / 3600), 23)::INTEGER AS hour_no,
           count(*) AS readings, avg(value) AS mean_value
    FROM window_readings JOIN sepsis_cohort USING (stay_id)
    GROUP BY ALL
),
grid AS (SELECT *, unnest(range(24))::INTEGER AS hour_no FROM (SELECT DISTINCT stay_id, source, feature_name
    FROM hourly))
SELECT stay_id, source, feature_name, hour_no, coalesce(readings, 0) AS reading_count, mean_value,
       last_value(mean_value IGNORE NULLS) OVER so_far AS carried_value,
       hour_no - max(if(readings > 0, hour_no, NULL)) OVER so_far AS hours_stale
FROM grid LEFT JOIN hourly USING (stay_id, source, feature_name, hour_no)
WINDOW so_far AS (PARTITION BY stay_id, source, feature_name ORDER BY hour_no)
