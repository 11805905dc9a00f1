-- uses: clean_diagnoses, missing_markers
SELECT hadm_id, seq_num, icd_code, icd_version,
       (
           SELECT coalesce(list(DISTINCT long_title ORDER BY long_title), []) FROM d_icd_diagnoses t
           WHERE t.icd_code = d.icd_code AND t.icd_version = d.icd_version AND long_title NOT IN (FROM missing_markers)
       ) AS titles
FROM clean_diagnoses d
