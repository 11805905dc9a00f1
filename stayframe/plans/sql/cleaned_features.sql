-- uses: window_readings, feature_means
WITH once AS (SELECT DISTINCT stay_id, source, feature_name, itemid, charttime, value FROM window_readings),
ranked AS (
    SELECT *, count(*) OVER (item ORDER BY value) AS reached, count(*) OVER item AS total
    FROM once
    WINDOW item AS (PARTITION BY source, feature_name, itemid)
),
limits AS (
    SELECT source, feature_name, itemid,
           min(value) FILTER (reached * 100 >= total) AS low, min(value) FILTER (reached * 100 >= total * 99) AS high
    FROM ranked
    GROUP BY ALL
)
SELECT stay_id, source, feature_name, reading_count AS raw_count, reading_count - count(*) AS repeat_count,
       count(*) FILTER (value NOT BETWEEN low AND high) AS outlier_count, mean_value AS raw_mean,
       avg(if(feature_name = 'temperature' AND value > 50, (value - 32) / 1.8, value))
           FILTER (value BETWEEN low AND high) AS clean_mean
FROM once JOIN limits USING (source, feature_name, itemid) JOIN feature_means USING (stay_id, source, feature_name)
GROUP BY stay_id, source, feature_name, reading_count, mean_value
