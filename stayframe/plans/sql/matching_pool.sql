-- The cases and the possible controls, each with its stratum. Which of them are paired is open.
-- uses: sepsis_cohort, stay_combinations
WITH controls AS (
    FROM stay_combinations
    WHERE NOT septic AND discharged AND anchor_age >= 18 AND los > 1
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY lines) = 1
)
SELECT stay_id, coalesce(gender, 'null') AS gender, anchor_age // 10 * 10 AS age_decade, is_case
FROM (
    SELECT stay_id, gender, anchor_age, true AS is_case FROM sepsis_cohort
    UNION ALL
    SELECT stay_id, gender, anchor_age, false FROM controls
    WHERE subject_id NOT IN (SELECT subject_id FROM sepsis_cohort) AND stay_id NOT IN (SELECT stay_id
        FROM sepsis_cohort)
)
