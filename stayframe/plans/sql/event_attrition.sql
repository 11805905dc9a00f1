-- uses: event_rows, feature_catalog, sepsis_cohort
WITH links AS (
    SELECT intime, unnest(['chart', 'output', 'lab']) AS source, unnest([stay_id, stay_id, hadm_id]) AS link_id
    FROM sepsis_cohort
),
fates AS (
    SELECT source,
           CASE WHEN NOT EXISTS (FROM feature_catalog c
               WHERE c.source = e.source AND c.itemid = e.itemid) THEN 'uncatalogued'
                WHEN NOT EXISTS (FROM links l WHERE l.source = e.source AND l.link_id = e.link_id) THEN 'not_in_cohort'
                WHEN charttime IS NULL THEN 'bad_time'
                WHEN NOT EXISTS (
                    FROM links l
                    WHERE l.source = e.source AND l.link_id = e.link_id
                      AND e.charttime BETWEEN l.intime AND l.intime + INTERVAL 24 HOURS
                ) THEN 'outside_window'
                WHEN value IS NULL THEN 'bad_value'
                ELSE 'used' END AS fate
    FROM event_rows e
)
SELECT source, fate, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS row_share
FROM fates
GROUP BY source, fate
