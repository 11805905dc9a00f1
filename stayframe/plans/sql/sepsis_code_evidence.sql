-- uses: sepsis_tests
WITH matches AS (
    SELECT *, count(DISTINCT code) OVER (PARTITION BY hadm_id) AS codes
    FROM sepsis_tests
    WHERE hadm_id IS NOT NULL AND (by_prefix OR by_title)
)
SELECT code, by_prefix, count(DISTINCT hadm_id) AS admission_count,
       count(DISTINCT hadm_id) FILTER (by_title) AS title_admissions,
       count(DISTINCT hadm_id) FILTER (codes = 1) AS sole_admissions,
       count(DISTINCT icd_code) AS spelling_count
FROM matches
GROUP BY ALL
