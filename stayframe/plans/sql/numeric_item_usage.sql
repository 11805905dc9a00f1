-- uses: event_rows, dictionary_rows
SELECT source, itemid, count(*) AS event_count
FROM event_rows SEMI JOIN (FROM dictionary_rows WHERE is_numeric) USING (source, itemid)
GROUP BY ALL
