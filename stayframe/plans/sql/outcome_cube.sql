-- uses: sepsis_cohort
SELECT grouping(first_careunit, admission_type, anchor_year_group)::INTEGER AS level,
       first_careunit, admission_type, anchor_year_group, count(*) AS stay_count, count(DISTINCT subject_id)
           AS patient_count,
       count(*) FILTER (hospital_expire_flag IN (0, 1)) AS known_count, count(*) FILTER (hospital_expire_flag = 1)
           AS death_count,
       avg(hospital_expire_flag) FILTER (hospital_expire_flag IN (0, 1)) AS mortality,
       median(icu_los_days) AS median_icu_days, avg(hospital_los_days) AS mean_hospital_days
FROM (
    SELECT * REPLACE (
        coalesce(first_careunit, 'null') AS first_careunit,
        coalesce(admission_type, 'null') AS admission_type,
        coalesce(anchor_year_group, 'null') AS anchor_year_group
    )
    FROM sepsis_cohort
)
GROUP BY CUBE (first_careunit, admission_type, anchor_year_group)
HAVING count(*) > 0
