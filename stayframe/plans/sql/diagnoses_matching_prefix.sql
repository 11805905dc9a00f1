-- uses: sepsis_tests
SELECT hadm_id, seq_num, icd_code, icd_version FROM sepsis_tests WHERE hadm_id IS NOT NULL AND by_prefix
