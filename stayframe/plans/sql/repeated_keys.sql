-- uses: clean_patients, clean_admissions, clean_stays
WITH records AS (
    SELECT 'patients' AS table_name, subject_id AS entity_id, line_no AS line, COLUMNS(* EXCLUDE (line_no))::VARCHAR
    FROM clean_patients
    UNION ALL BY NAME
    SELECT 'admissions' AS table_name, hadm_id AS entity_id, line_no AS line, COLUMNS(* EXCLUDE (line_no))::VARCHAR
    FROM clean_admissions
    UNION ALL BY NAME
    SELECT 'icustays' AS table_name, stay_id AS entity_id, line_no AS line, COLUMNS(* EXCLUDE (line_no))::VARCHAR
    FROM clean_stays
),
fields AS (
    SELECT table_name, entity_id, field, count(*) AS row_count, min(line) AS first_line, max(line) AS last_line,
           count(DISTINCT [cell]) > 1 AS differs
    FROM records UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (table_name, entity_id, line))))
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, entity_id, row_count, first_line, last_line,
       coalesce(list(field ORDER BY field) FILTER (differs), []) AS differing_columns
FROM fields
WHERE row_count > 1
GROUP BY ALL
