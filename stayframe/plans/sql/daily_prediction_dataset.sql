-- uses: sepsis_cohort, cohort_events, feature_catalog, candidate_columns
WITH stay_days AS (
    SELECT stay_id, day_no, intime + to_hours(24 * day_no) AS day_end, deathtime
    FROM (SELECT *, unnest(range(1, date_diff('day', intime, outtime) + 1))::INTEGER AS day_no FROM sepsis_cohort)
    WHERE day_end < outtime AND (deathtime IS NULL OR day_end < deathtime)
), daily_means AS (
    SELECT d.*, k.column_name, k.middle, avg(e.value) AS measured
    FROM stay_days d
    CROSS JOIN (FROM candidate_columns WHERE source <> 'static' AND NOT dropped) k
    LEFT JOIN (FROM cohort_events JOIN feature_catalog USING (source, itemid)) e
        ON e.stay_id = d.stay_id AND e.source = k.source AND e.feature_name = k.column_name
        AND e.charttime BETWEEN d.day_end - INTERVAL 24 HOURS AND d.day_end
    GROUP BY ALL
)
SELECT stay_id, day_no, column_name AS feature_name, day_end, coalesce(latest, middle) AS value,
       if(measured IS NOT NULL, 'measured', if(latest IS NOT NULL, 'carried', 'median')) AS origin,
       coalesce(deathtime <= day_end + INTERVAL 48 HOURS, false) AS died_48h
FROM (
    SELECT *, last_value(measured IGNORE NULLS) OVER (PARTITION BY stay_id, column_name ORDER BY day_no) AS latest
    FROM daily_means
)
