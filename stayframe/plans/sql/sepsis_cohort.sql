-- uses: stay_combinations, study_settings
SELECT stay_id, subject_id, hadm_id, gender, anchor_age, anchor_year, anchor_year_group, dod,
       race, marital_status, insurance, language, admission_type, admission_location, discharge_location,
       admittime, dischtime, deathtime, first_careunit, last_careunit, intime, outtime,
       los AS icu_los_days,
       (epoch_us(dischtime) - epoch_us(admittime)) / 86400e6 AS hospital_los_days,
       hospital_expire_flag,
       1 AS sepsis_flag
FROM stay_combinations
WHERE septic AND discharged AND anchor_age >= 18 AND los > (SELECT min_los_days FROM study_settings)
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY lines) = 1
