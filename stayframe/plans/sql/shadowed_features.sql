-- uses: feature_means, feature_cells
SELECT stay_id, feature_name, lost.source AS lost_source, kept.source AS kept_source,
       lost.mean_value AS lost_mean, kept.value AS kept_mean, kept.value IS NULL AS only_lost
FROM feature_means lost JOIN feature_cells kept USING (stay_id, feature_name)
WHERE lost.source <> kept.source
