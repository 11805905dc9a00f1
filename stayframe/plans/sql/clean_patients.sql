-- uses: missing_markers
SELECT * REPLACE (
    if(gender IN (FROM missing_markers), NULL, gender) AS gender,
    if(anchor_year_group IN (FROM missing_markers), NULL, anchor_year_group) AS anchor_year_group,
    if(dod IN (FROM missing_markers), NULL, dod) AS dod
)
FROM patients
