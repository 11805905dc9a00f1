-- uses: window_events
SELECT stay_id, itemid, charttime, value FROM window_events WHERE source = 'chart'
