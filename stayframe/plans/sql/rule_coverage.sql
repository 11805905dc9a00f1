-- uses: feature_catalog, window_readings, candidate_columns
WITH features AS (SELECT DISTINCT source, feature_name FROM feature_rules WHERE source IN ('chart', 'output', 'lab')),
items AS (SELECT source, feature_name, count(*) AS item_total FROM feature_catalog GROUP BY ALL),
seen AS (SELECT source, feature_name, count(*) AS readings, count(DISTINCT stay_id) AS reached FROM window_readings
    GROUP BY ALL)
SELECT f.source, f.feature_name, coalesce(item_total, 0) AS item_count, coalesce(readings, 0) AS reading_count,
       coalesce(reached, 0) AS stay_count,
       CASE WHEN item_total IS NULL THEN 'no_item' WHEN readings IS NULL THEN 'unobserved'
            WHEN c.source <> f.source THEN 'shadowed' WHEN c.dropped THEN 'sparse' ELSE 'kept' END AS status
FROM features f
LEFT JOIN items USING (source, feature_name)
LEFT JOIN seen USING (source, feature_name)
LEFT JOIN candidate_columns c ON c.column_name = f.feature_name
