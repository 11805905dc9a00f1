-- uses: stay_combinations
WITH variants AS (
    SELECT *, unnest([true, false]) AS require_discharge
    FROM (SELECT *, unnest([0, 1, 2]) AS min_los_days FROM (SELECT unnest([16, 18, 65]) AS min_age))
),
members AS (
    FROM variants
    LEFT JOIN stay_combinations
        ON admitted AND septic AND anchor_age >= min_age AND los > min_los_days
            AND (discharged OR NOT require_discharge)
    QUALIFY row_number() OVER (PARTITION BY min_age, min_los_days, require_discharge, stay_id ORDER BY lines) = 1
)
SELECT min_age, min_los_days, require_discharge, count(stay_id) AS stay_count,
       count(DISTINCT subject_id) AS patient_count, count(*) FILTER (hospital_expire_flag = 1) AS death_count
FROM members
GROUP BY ALL
