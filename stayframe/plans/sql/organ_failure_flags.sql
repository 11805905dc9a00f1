-- uses: sepsis_cohort, clean_diagnoses
WITH coded AS (
    SELECT c.stay_id, c.hadm_id, coalesce(d.code, '') AS code, lower(coalesce(t.long_title, '')) AS title
    FROM sepsis_cohort c
    LEFT JOIN clean_diagnoses d ON d.hadm_id = c.hadm_id
    LEFT JOIN d_icd_diagnoses t ON t.icd_code = d.icd_code AND t.icd_version = d.icd_version
),
flags AS (
    SELECT stay_id, hadm_id,
           bool_or(regexp_matches(code, '^(584|N17)') OR contains(title, 'kidney failure')) AS kidney,
           bool_or(regexp_matches(code, '^(570|K72)') OR contains(title, 'liver failure')) AS liver,
           bool_or(regexp_matches(code, '^(428|I50)') OR contains(title, 'heart failure')) AS heart,
           bool_or(regexp_matches(code, '^(51881|J96)') OR contains(title, 'respiratory failure')) AS respiratory
    FROM coded
    GROUP BY ALL
)
SELECT *, kidney::INTEGER + liver::INTEGER + heart::INTEGER + respiratory::INTEGER AS failure_count FROM flags
