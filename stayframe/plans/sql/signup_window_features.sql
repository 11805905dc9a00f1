WITH anchors AS (
    SELECT user_id, min(ts) AS anchor
    FROM events
    WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT a.user_id, a.anchor,
       avg(value) FILTER (event_type = 'click') AS mean_click,
       avg(value) FILTER (event_type = 'error') AS mean_error,
       avg(value) FILTER (event_type = 'purchase') AS mean_purchase,
       avg(value) FILTER (event_type = 'signup') AS mean_signup,
       avg(value) FILTER (event_type = 'view') AS mean_view
FROM anchors a
LEFT JOIN events e ON e.user_id = a.user_id AND isfinite(value) AND ts BETWEEN anchor AND anchor + INTERVAL 24 HOURS
GROUP BY ALL
