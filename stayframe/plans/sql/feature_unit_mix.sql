-- uses: window_readings
WITH units AS (
    SELECT source, feature_name, itemid,
           coalesce(nullif(translate(trim(valueuom, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               ''), 'null')
               AS unit,
           count(*) AS reading_count, count(DISTINCT stay_id) AS stay_count,
           min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
    FROM window_readings
    GROUP BY ALL
)
SELECT *, reading_count / sum(reading_count) OVER feature AS reading_share,
       count(DISTINCT nullif(unit, 'null')) OVER feature > 1 AS mixed_units
FROM units
WINDOW feature AS (PARTITION BY source, feature_name)
