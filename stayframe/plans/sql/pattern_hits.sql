-- uses: rule_matches, event_rows
SELECT r.source, feature_name, pattern, count(DISTINCT m.itemid) AS item_count, count(e.itemid) AS event_count
FROM (SELECT DISTINCT source, feature_name, pattern FROM feature_rules) r
LEFT JOIN (SELECT DISTINCT source, itemid, feature_name, pattern FROM rule_matches) m
    USING (source, feature_name, pattern)
LEFT JOIN event_rows e ON e.source = m.source AND e.itemid = m.itemid
GROUP BY ALL
