-- uses: clean_diagnoses
SELECT icd_code, code, count(*) AS row_count FROM clean_diagnoses GROUP BY ALL
