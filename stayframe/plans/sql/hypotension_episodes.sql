-- uses: window_readings
WITH points AS (
    SELECT stay_id, charttime, min(value) AS level
    FROM window_readings
    WHERE source = 'chart' AND feature_name = 'mean_arterial_pressure'
    GROUP BY ALL
),
lows AS (
    SELECT *,
           (SELECT min(n.charttime) FROM points n
               WHERE n.stay_id = p.stay_id AND n.charttime > p.charttime AND n.level >= 65)
               AS recovery_time
    FROM points p
    WHERE level < 65
)
SELECT stay_id, (row_number() OVER (PARTITION BY stay_id ORDER BY min(charttime)))::INTEGER AS episode_no,
       min(charttime) AS start_time, max(charttime) AS last_low_time, recovery_time,
       count(*) AS point_count, min(level) AS lowest_value
FROM lows
GROUP BY stay_id, recovery_time
