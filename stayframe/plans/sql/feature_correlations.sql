-- uses: feature_cells
WITH pairs AS (
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM feature_cells a JOIN feature_cells b ON a.stay_id = b.stay_id AND a.feature_name < b.feature_name
)
SELECT feature_a, feature_b, count(x) AS stay_count,
       if(count(x) >= 3 AND max(x) - min(x) >= 1e-6 AND max(y) - min(y) >= 1e-6, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
