-- uses: missing_markers
SELECT * REPLACE (
    if(admission_type IN (FROM missing_markers), NULL, admission_type) AS admission_type,
    if(admission_location IN (FROM missing_markers), NULL, admission_location) AS admission_location,
    if(discharge_location IN (FROM missing_markers), NULL, discharge_location) AS discharge_location,
    if(insurance IN (FROM missing_markers), NULL, insurance) AS insurance,
    if(language IN (FROM missing_markers), NULL, language) AS language,
    if(marital_status IN (FROM missing_markers), NULL, marital_status) AS marital_status,
    if(race IN (FROM missing_markers), NULL, race) AS race
)
FROM admissions
