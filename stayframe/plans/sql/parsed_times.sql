-- uses: event_rows
SELECT time_text, charttime, count(*) AS row_count FROM event_rows GROUP BY ALL
