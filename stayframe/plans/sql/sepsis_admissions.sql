-- uses: sepsis_tests
SELECT DISTINCT hadm_id FROM sepsis_tests WHERE hadm_id IS NOT NULL AND (by_prefix OR by_title)
