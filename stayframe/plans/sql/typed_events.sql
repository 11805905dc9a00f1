-- uses: event_rows
SELECT source, link_id, itemid, charttime, value, valueuom, storetime
FROM event_rows
WHERE link_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL AND value IS NOT NULL
