-- uses: feature_cells, sepsis_cohort
WITH cells AS (
    SELECT coalesce(anchor_year_group, 'null') AS era, feature_name, value
        FROM feature_cells JOIN sepsis_cohort USING (stay_id)
),
compared AS (
    SELECT g.era AS anchor_year_group, feature_name,
           avg((value IS NULL)::INTEGER) FILTER (c.era = g.era) AS missing_rate,
           avg((value IS NULL)::INTEGER) FILTER (c.era <> g.era) AS rest_missing_rate,
           avg(value) FILTER (c.era = g.era) AS mean_value, avg(value) FILTER (c.era <> g.era) AS rest_mean,
           stddev_pop(value) AS deviation
    FROM (SELECT DISTINCT era, feature_name FROM cells) g JOIN cells c USING (feature_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (deviation), if(deviation >= 1e-6, (mean_value - rest_mean) / deviation, NULL) AS shift FROM compared
