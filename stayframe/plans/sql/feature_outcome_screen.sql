-- uses: feature_cells, sepsis_cohort
WITH cells AS (SELECT feature_name, value, hospital_expire_flag AS died
    FROM feature_cells JOIN sepsis_cohort USING (stay_id)),
contests AS (
    SELECT feature_name, avg((sign(round(d.value, 8) - round(s.value, 8)) + 1) / 2) AS auc
    FROM cells d JOIN cells s USING (feature_name)
    WHERE d.died = 1 AND s.died = 0
    GROUP BY ALL
)
SELECT feature_name, count(value) FILTER (died = 1) AS died_count, count(value) FILTER (died = 0) AS survived_count,
       avg(value) FILTER (died = 1) AS died_mean, avg(value) FILTER (died = 0) AS survived_mean, auc
FROM cells LEFT JOIN contests USING (feature_name)
GROUP BY ALL
