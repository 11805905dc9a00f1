-- uses: feature_catalog, event_rows
WITH conflicts AS (
    SELECT source, itemid, list(feature_name ORDER BY feature_name) AS feature_names
    FROM feature_catalog
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT c.*, count(e.itemid) AS event_count, count(DISTINCT e.link_id) AS link_count
FROM conflicts c LEFT JOIN event_rows e ON e.source = c.source AND e.itemid = c.itemid
GROUP BY ALL
