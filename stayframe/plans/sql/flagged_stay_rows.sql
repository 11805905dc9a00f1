-- uses: clean_stays, sepsis_admissions
SELECT hadm_id, * EXCLUDE (hadm_id) FROM clean_stays WHERE hadm_id IN (FROM sepsis_admissions)
