-- uses: typed_events
WITH ranked AS (
    SELECT *, count(delay) OVER (item ORDER BY delay) AS reached, count(delay) OVER item AS total
    FROM (SELECT source, itemid, floor((epoch_us(storetime) - epoch_us(charttime)) / 1e6)::BIGINT AS delay
        FROM typed_events)
    WINDOW item AS (PARTITION BY source, itemid)
)
SELECT source, itemid, count(*) AS event_count, count(*) - count(delay) AS unstored_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 86400) AS late_count,
       min(delay) FILTER (reached * 2 >= total) AS median_seconds,
       min(delay) FILTER (reached * 100 >= total * 99) AS p99_seconds,
       max(delay) AS max_seconds
FROM ranked
GROUP BY ALL
