-- uses: window_events
SELECT stay_id, link_id AS hadm_id, itemid, charttime, value FROM window_events WHERE source = 'lab'
