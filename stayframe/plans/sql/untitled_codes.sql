-- uses: clean_diagnoses, missing_markers
WITH unknown_codes AS (
    SELECT icd_code, icd_version, code, count(*) AS row_count, count(DISTINCT hadm_id) AS admission_count
    FROM clean_diagnoses ANTI JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
    GROUP BY ALL
)
SELECT icd_code, icd_version, code AS normalised_code,
       (
           SELECT min(t.icd_code) FROM d_icd_diagnoses t
           WHERE t.icd_version = u.icd_version AND t.icd_code NOT IN (FROM missing_markers)
             AND upper(regexp_replace(t.icd_code, '[^A-Za-z0-9]', '', 'g')) = u.code
       ) AS suggested_code,
       row_count, admission_count
FROM unknown_codes u
