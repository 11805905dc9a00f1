-- uses: sepsis_cohort
SELECT * EXCLUDE (dod, admittime, dischtime, deathtime, intime, outtime) FROM sepsis_cohort
