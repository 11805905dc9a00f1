-- uses: feature_means
SELECT feature_name, source, count(*) AS stay_count
FROM feature_means
GROUP BY feature_name, source
QUALIFY row_number() OVER (PARTITION BY feature_name ORDER BY list_position(['chart', 'output', 'lab'], source)) = 1
