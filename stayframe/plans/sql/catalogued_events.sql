-- uses: typed_events, feature_catalog
SELECT source, link_id, itemid, feature_name, charttime, value
    FROM typed_events JOIN feature_catalog USING (source, itemid)
