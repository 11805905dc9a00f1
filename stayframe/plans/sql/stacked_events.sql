-- uses: event_rows
SELECT source, link_id, itemid, charttime, value FROM event_rows
