-- uses: window_readings
WITH readings AS (
    SELECT *, min(charttime) OVER series AS earliest, max(charttime) OVER series AS latest
    FROM window_readings
    WINDOW series AS (PARTITION BY stay_id, source, feature_name)
)
SELECT stay_id, source, feature_name, count(*) AS reading_count, min(value) AS min_value, max(value) AS max_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value,
       avg(value) FILTER (charttime = earliest) AS first_value, avg(value) FILTER (charttime = latest) AS last_value,
       if(min(charttime) < max(charttime), regr_slope(value, epoch(charttime - earliest) / 3600), NULL)
           AS slope_per_hour
FROM readings
GROUP BY ALL
