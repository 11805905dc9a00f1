-- Every stay row with every copy of its admission and patient. The lowest `lines` come first in the files.
-- uses: clean_stays, clean_admissions, clean_patients, sepsis_admissions
SELECT s.* EXCLUDE (line_no), a.* EXCLUDE (line_no, subject_id, hadm_id), p.* EXCLUDE (line_no, subject_id),
       [s.line_no, a.line_no, p.line_no] AS lines,
       a.line_no IS NOT NULL AS admitted,
       s.hadm_id IN (FROM sepsis_admissions) AS septic,
       a.dischtime IS NOT NULL AND a.discharge_location IS NOT NULL AS discharged
FROM clean_stays s
LEFT JOIN clean_admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
LEFT JOIN clean_patients p ON p.subject_id = s.subject_id
WHERE s.stay_id IS NOT NULL
