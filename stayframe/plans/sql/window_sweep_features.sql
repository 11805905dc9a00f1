-- uses: cohort_events, feature_catalog
SELECT window_hours, stay_id, source, feature_name, count(*) AS reading_count, avg(value) AS mean_value
FROM (SELECT *, unnest([6, 12, 24, 48, 72]) AS window_hours
    FROM cohort_events JOIN feature_catalog USING (source, itemid))
WHERE charttime BETWEEN intime AND intime + to_hours(window_hours)
GROUP BY ALL
