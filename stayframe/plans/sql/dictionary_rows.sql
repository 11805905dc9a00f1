-- Each source's item dictionary.
-- uses: missing_markers
SELECT source, line_no, itemid, if(label IN (FROM missing_markers), NULL, label) AS label, is_numeric
FROM (
    SELECT unnest(['chart', 'output']) AS source, line_no, itemid, label, param_type ILIKE '%numeric%' AS is_numeric
    FROM d_items
    UNION ALL
    SELECT 'lab', line_no, itemid, label, true FROM d_labitems
)
