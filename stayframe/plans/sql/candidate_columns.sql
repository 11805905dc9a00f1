-- Each candidate column's place, kind, gaps and median. There are none without a cohort.
-- uses: candidate_cells, feature_suppliers, study_settings
SELECT column_name,
       coalesce(any_value(source), 'static') AS source,
       list_position([
           'gender', 'anchor_age', 'anchor_year', 'anchor_year_group', 'race', 'marital_status', 'insurance',
               'language',
           'admission_type', 'admission_location', 'discharge_location', 'first_careunit', 'last_careunit',
           'icu_los_days', 'hospital_los_days', 'hospital_expire_flag', 'sepsis_flag', 'chart', 'output', 'lab'
       ], coalesce(any_value(source), column_name)) AS section,
       column_name IN (
           'gender', 'anchor_year_group', 'race', 'marital_status', 'insurance', 'language',
           'admission_type', 'admission_location', 'discharge_location', 'first_careunit', 'last_careunit'
       ) AS is_text,
       count(*) AS stays,
       count(*) - count(num_value) - count(text_value) AS gaps,
       (count(*) - count(num_value) - count(text_value)) * 100
           >= count(*) * (SELECT threshold_percent FROM study_settings) AS dropped,
       median(num_value) AS middle
FROM candidate_cells LEFT JOIN feature_suppliers ON feature_name = column_name
GROUP BY column_name
