-- uses: sepsis_cohort
WITH firsts AS (
    SELECT coalesce(first_careunit, 'null') AS unit,
           if(regexp_full_match(dod, '\d{4}-\d\d-\d\d'), try_cast(dod AS DATE), NULL) - intime::DATE AS death_day
    FROM sepsis_cohort
    WHERE intime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) = 1
)
SELECT unit AS first_careunit, day_no, count(*) FILTER (death_day IS NULL OR death_day >= day_no) AS at_risk,
       count(*) FILTER (death_day = day_no) AS death_count,
       count(*) FILTER (death_day IS NULL OR death_day > day_no) / count(*) AS survival
FROM (SELECT *, unnest(range(91))::INTEGER AS day_no FROM firsts WHERE coalesce(death_day, 0) >= 0)
GROUP BY ALL
