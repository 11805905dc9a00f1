WITH links(child_table, column_name, parent_table) AS (
    VALUES ('admissions', 'subject_id', 'patients'), ('icustays', 'hadm_id', 'admissions'),
           ('diagnoses_icd', 'hadm_id', 'admissions'), ('labevents', 'hadm_id', 'admissions'),
           ('chartevents', 'stay_id', 'icustays'), ('outputevents', 'stay_id', 'icustays'),
           ('chartevents', 'itemid', 'd_items'), ('outputevents', 'itemid', 'd_items'), ('labevents', 'itemid',
               'd_labitems')
),
children(child, id_column, id, known) AS (
    SELECT 'admissions', 'subject_id', subject_id, subject_id IN (SELECT subject_id FROM patients) FROM admissions
    UNION ALL SELECT 'icustays', 'hadm_id', hadm_id, hadm_id IN (SELECT hadm_id FROM admissions) FROM icustays
    UNION ALL SELECT 'diagnoses_icd', 'hadm_id', hadm_id, hadm_id IN (SELECT hadm_id FROM admissions) FROM diagnoses_icd
    UNION ALL SELECT 'labevents', 'hadm_id', hadm_id, hadm_id IN (SELECT hadm_id FROM admissions) FROM labevents
    UNION ALL SELECT 'chartevents', 'stay_id', stay_id, stay_id IN (SELECT stay_id FROM icustays) FROM chartevents
    UNION ALL SELECT 'outputevents', 'stay_id', stay_id, stay_id IN (SELECT stay_id FROM icustays) FROM outputevents
    UNION ALL SELECT 'chartevents', 'itemid', itemid, itemid IN (SELECT itemid FROM d_items) FROM chartevents
    UNION ALL SELECT 'outputevents', 'itemid', itemid, itemid IN (SELECT itemid FROM d_items) FROM outputevents
    UNION ALL SELECT 'labevents', 'itemid', itemid, itemid IN (SELECT itemid FROM d_labitems) FROM labevents
)
SELECT links.*, count(child) AS row_count, count(child) - count(id) AS null_rows,
       count(id) FILTER (known IS NOT TRUE) AS orphan_rows, count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_ids
FROM links LEFT JOIN children ON child = child_table AND id_column = column_name
GROUP BY ALL
