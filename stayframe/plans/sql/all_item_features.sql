-- uses: first_stay_rows, typed_events
WITH links AS (
    SELECT stay_id, intime, unnest(['chart', 'output', 'lab']) AS source, unnest([stay_id, stay_id, hadm_id]) AS link_id
    FROM first_stay_rows
)
SELECT stay_id, source, itemid, count(*) AS reading_count, avg(value) AS mean_value
FROM typed_events JOIN links USING (source, link_id)
WHERE charttime BETWEEN intime AND intime + INTERVAL 24 HOURS
GROUP BY ALL
