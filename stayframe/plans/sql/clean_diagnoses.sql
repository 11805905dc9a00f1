-- uses: missing_markers
SELECT *, upper(regexp_replace(coalesce(icd_code, ''), '[^A-Za-z0-9]', '', 'g')) AS code
FROM (
    SELECT * REPLACE (
        if(icd_code IN (FROM missing_markers), NULL, icd_code) AS icd_code,
        if(icd_version IN (FROM missing_markers), NULL, icd_version) AS icd_version
    )
    FROM diagnoses_icd
)
