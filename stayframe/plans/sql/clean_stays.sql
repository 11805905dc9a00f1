-- uses: missing_markers
SELECT * REPLACE (
    if(first_careunit IN (FROM missing_markers), NULL, first_careunit) AS first_careunit,
    if(last_careunit IN (FROM missing_markers), NULL, last_careunit) AS last_careunit,
    if(isnan(los), NULL, los) AS los
)
FROM icustays
