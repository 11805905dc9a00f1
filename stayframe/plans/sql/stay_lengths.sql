-- uses: sepsis_cohort
SELECT stay_id, admittime, dischtime, hospital_los_days, icu_los_days FROM sepsis_cohort
