-- uses: event_rows, sepsis_cohort
WITH results AS (
    SELECT hadm_id, charttime, value
    FROM event_rows
    WHERE source = 'lab' AND charttime IS NOT NULL AND value IS NOT NULL
      AND itemid IN (SELECT itemid FROM d_labitems WHERE lower(label) = 'creatinine')
),
followed AS (
    SELECT stay_id, r.charttime, r.value,
           (
               SELECT min(b.value) FROM results b
               WHERE b.hadm_id = r.hadm_id AND b.charttime < r.charttime
                   AND b.charttime >= r.charttime - INTERVAL 48 HOURS
           ) AS baseline
    FROM sepsis_cohort c
    JOIN results r ON r.hadm_id = c.hadm_id AND r.charttime BETWEEN intime AND intime + INTERVAL 168 HOURS
),
onsets AS (
    FROM followed
    WHERE round(value - baseline, 6) >= 0.3
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY charttime, value DESC) = 1
)
SELECT stay_id, stay_id IN (SELECT stay_id FROM followed) AS tested, charttime AS onset_time, value AS onset_value,
       baseline AS baseline_value, charttime > intime + INTERVAL 24 HOURS AS after_first_day
FROM sepsis_cohort LEFT JOIN onsets USING (stay_id)
