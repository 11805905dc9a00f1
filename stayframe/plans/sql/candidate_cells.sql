-- uses: sepsis_cohort, feature_cells
WITH static_cells AS (
    SELECT stay_id, column_name, NULL AS num_value, text_value
    FROM sepsis_cohort UNPIVOT INCLUDE NULLS (text_value FOR column_name IN (
        gender, anchor_year_group, race, marital_status, insurance, language,
        admission_type, admission_location, discharge_location, first_careunit, last_careunit
    ))
    UNION ALL
    SELECT stay_id, column_name, num_value, NULL
    FROM sepsis_cohort UNPIVOT INCLUDE NULLS (num_value FOR column_name IN (
        anchor_age, anchor_year, icu_los_days, hospital_los_days, hospital_expire_flag, sepsis_flag
    ))
)
FROM static_cells UNION ALL SELECT stay_id, feature_name, value, NULL FROM feature_cells
