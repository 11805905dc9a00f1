-- uses: stay_combinations
WITH steps AS (
    SELECT unnest(range(1, 8))::INTEGER AS step_no,
           unnest(['all_stays', 'admission', 'sepsis', 'adult', 'stay_length', 'discharge_time', 'discharge_location'])
               AS step_name
),
counts AS (
    SELECT step_no, step_name, count(DISTINCT stay_id) AS stay_count, count(DISTINCT subject_id) AS patient_count
    FROM steps
    LEFT JOIN stay_combinations
        ON (step_no < 2 OR admitted) AND (step_no < 3 OR septic) AND (step_no < 4 OR anchor_age >= 18)
       AND (step_no < 5 OR los > 1) AND (step_no < 6 OR dischtime IS NOT NULL) AND (step_no < 7 OR discharged)
    GROUP BY ALL
)
SELECT *, coalesce(lag(stay_count) OVER (ORDER BY step_no) - stay_count, 0) AS stays_lost FROM counts
