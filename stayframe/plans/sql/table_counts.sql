SELECT 'patients' AS table_name, count(*) AS row_count, 7 AS column_count, count(DISTINCT subject_id) AS patient_count,
       NULL::BIGINT AS admission_count, NULL::BIGINT AS stay_count
FROM patients
UNION ALL SELECT 'admissions', count(*), 14, count(DISTINCT subject_id), count(DISTINCT hadm_id), NULL FROM admissions
UNION ALL SELECT 'diagnoses_icd', count(*), 5, count(DISTINCT subject_id), count(DISTINCT hadm_id), NULL
    FROM diagnoses_icd
UNION ALL SELECT 'labevents', count(*), 10, count(DISTINCT subject_id), count(DISTINCT hadm_id), NULL FROM labevents
UNION ALL SELECT 'd_icd_diagnoses', count(*), 3, NULL, NULL, NULL FROM d_icd_diagnoses
UNION ALL SELECT 'd_items', count(*), 5, NULL, NULL, NULL FROM d_items
UNION ALL SELECT 'd_labitems', count(*), 4, NULL, NULL, NULL FROM d_labitems
UNION ALL
SELECT 'icustays', count(*), 9, count(DISTINCT subject_id), count(DISTINCT hadm_id), count(DISTINCT stay_id)
FROM icustays
UNION ALL
SELECT 'chartevents', count(*), 9, count(DISTINCT subject_id), count(DISTINCT hadm_id), count(DISTINCT stay_id)
FROM chartevents
UNION ALL
SELECT 'outputevents', count(*), 8, count(DISTINCT subject_id), count(DISTINCT hadm_id), count(DISTINCT stay_id)
FROM outputevents
