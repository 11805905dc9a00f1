-- Each diagnosis with the outcome of both sepsis tests.
-- uses: clean_diagnoses
SELECT d.*,
       regexp_matches(code, '^(038|99591|99592|78552|A40|A41|R6520|R6521)') AS by_prefix,
       EXISTS (
           FROM d_icd_diagnoses t
           WHERE t.icd_code = d.icd_code AND t.icd_version = d.icd_version
             AND regexp_matches(lower(t.long_title), 'sepsis|septicemia|septic shock')
       ) AS by_title
FROM clean_diagnoses d
