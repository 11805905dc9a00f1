-- uses: feature_means
SELECT * EXCLUDE (source) FROM feature_means WHERE source = 'chart'
