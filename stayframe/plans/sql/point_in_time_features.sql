-- uses: window_events, feature_catalog, feature_means
WITH entered_in_time AS (
    SELECT stay_id, source, feature_name, count(*) AS readings, avg(value) AS known_mean
    FROM window_events JOIN feature_catalog USING (source, itemid)
    WHERE storetime <= intime + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT stay_id, source, feature_name, coalesce(readings, 0) AS known_count, known_mean, reading_count, mean_value
FROM feature_means LEFT JOIN entered_in_time USING (stay_id, source, feature_name)
