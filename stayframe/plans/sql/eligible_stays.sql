-- uses: stay_combinations
SELECT stay_id, subject_id, hadm_id, anchor_age, los, dischtime, discharge_location
FROM stay_combinations
WHERE discharged AND anchor_age >= 18 AND los > 1
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY lines) = 1
