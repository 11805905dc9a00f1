-- uses: cohort_events, feature_catalog
WITH recordings AS (
    SELECT DISTINCT stay_id, itemid, charttime, value, (1 + floor(epoch(charttime - intime) / 86400))::INTEGER AS day_no
    FROM cohort_events JOIN feature_catalog USING (source, itemid)
    WHERE source = 'output' AND feature_name = 'urine_output' AND charttime BETWEEN intime AND outtime
)
SELECT stay_id, day_no, count(*) AS recording_count, sum(value) AS day_total,
       sum(sum(value)) OVER (PARTITION BY stay_id ORDER BY day_no) AS running_total
FROM recordings
GROUP BY stay_id, day_no
