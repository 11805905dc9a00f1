-- uses: clean_stays, clean_admissions
SELECT s.subject_id, s.hadm_id, s.* EXCLUDE (subject_id, hadm_id),
       a.line_no AS line_no_adm, a.* EXCLUDE (line_no, subject_id, hadm_id)
FROM clean_stays s JOIN clean_admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
QUALIFY row_number() OVER (PARTITION BY s.line_no ORDER BY a.line_no) = 1
