-- uses: rule_matches
SELECT source, itemid, feature_name, first(label ORDER BY line_no) AS label FROM rule_matches GROUP BY ALL
