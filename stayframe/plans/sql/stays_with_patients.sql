-- uses: clean_stays, clean_patients
SELECT s.subject_id, s.* EXCLUDE (subject_id), p.line_no AS line_no_pat, p.* EXCLUDE (line_no, subject_id)
FROM clean_stays s LEFT JOIN clean_patients p ON p.subject_id = s.subject_id
QUALIFY row_number() OVER (PARTITION BY s.line_no ORDER BY p.line_no) = 1
