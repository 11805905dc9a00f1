-- uses: event_rows
SELECT value_text, value, count(*) AS row_count FROM event_rows WHERE source = 'output' GROUP BY ALL
