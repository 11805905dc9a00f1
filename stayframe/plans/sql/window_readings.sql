-- uses: window_events, feature_catalog
SELECT stay_id, source, feature_name, itemid, charttime, value, valueuom
FROM window_events JOIN feature_catalog USING (source, itemid)
