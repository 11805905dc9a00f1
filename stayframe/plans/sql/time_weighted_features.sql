-- uses: window_readings, sepsis_cohort, chart_features
WITH points AS (
    SELECT stay_id, feature_name, avg(value) AS level,
           epoch(coalesce(lead(charttime) OVER series, intime + INTERVAL 24 HOURS) - charttime) / 3600 AS stood
    FROM window_readings JOIN sepsis_cohort USING (stay_id)
    WHERE source = 'chart'
    GROUP BY stay_id, feature_name, charttime, intime
    WINDOW series AS (PARTITION BY stay_id, feature_name ORDER BY charttime)
)
SELECT stay_id, feature_name, count(*) AS point_count, sum(stood) AS covered_hours,
       if(sum(stood) = 0, max(level), sum(level * stood) / sum(stood)) AS weighted_mean, mean_value AS plain_mean
FROM points JOIN chart_features USING (stay_id, feature_name)
GROUP BY ALL
