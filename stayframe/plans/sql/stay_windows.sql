-- uses: sepsis_cohort
SELECT stay_id, hadm_id, intime AS window_start, intime + INTERVAL 24 HOURS AS window_end FROM sepsis_cohort
