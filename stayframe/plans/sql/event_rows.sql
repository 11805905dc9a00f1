-- Every row of the three event tables, with a time and a value that are null unless they are usable.
-- uses: missing_markers
SELECT source, link_id, hadm_id, subject_id, labevent_id, itemid,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND time_text >= '0001'
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS charttime,
       if(isfinite(number), number, NULL) AS value,
       if(unit IN (FROM missing_markers), NULL, unit) AS valueuom,
       storetime, time_text, value_text
FROM (
    SELECT 'chart' AS source, stay_id AS link_id, hadm_id, subject_id, NULL AS labevent_id, itemid,
           charttime AS time_text, value AS value_text, valuenum AS number, valueuom AS unit, storetime
    FROM chartevents
    UNION ALL
    SELECT 'output', stay_id, hadm_id, subject_id, NULL, itemid, charttime, value,
           if(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(value AS DOUBLE), NULL),
           valueuom, storetime
    FROM outputevents
    UNION ALL
    SELECT 'lab', hadm_id, hadm_id, subject_id, labevent_id, itemid, charttime, value, valuenum, valueuom, storetime
    FROM labevents
)
