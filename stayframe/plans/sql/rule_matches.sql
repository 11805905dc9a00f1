-- Each numeric dictionary row with each rule that matches it.
-- uses: dictionary_rows
SELECT d.source, d.itemid, d.line_no, d.label, r.feature_name, r.pattern
FROM dictionary_rows d
JOIN feature_rules r ON r.source = d.source AND regexp_matches(coalesce(d.label, ''), r.pattern, 'i')
WHERE d.is_numeric AND d.itemid IS NOT NULL
