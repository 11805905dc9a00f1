-- uses: window_events, feature_catalog, dictionary_rows, sepsis_cohort
WITH items AS (
    SELECT source, itemid, count(*) AS reading_count, count(DISTINCT stay_id) AS stay_count
    FROM window_events ANTI JOIN feature_catalog USING (source, itemid)
    GROUP BY ALL
),
first_labels AS (SELECT source, itemid, first(label ORDER BY line_no) AS label FROM dictionary_rows GROUP BY ALL)
SELECT source, itemid, label, reading_count, stay_count, stay_count / (SELECT count(*) FROM sepsis_cohort) AS coverage,
       (row_number() OVER (PARTITION BY source ORDER BY stay_count DESC, itemid))::INTEGER AS item_rank
FROM items LEFT JOIN first_labels USING (source, itemid)
