-- uses: window_readings
SELECT stay_id, source, feature_name, count(*) AS reading_count, avg(value) AS mean_value FROM window_readings
    GROUP BY ALL
