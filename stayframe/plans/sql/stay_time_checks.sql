-- uses: first_stay_rows
WITH first_admissions AS (FROM admissions QUALIFY line_no = min(line_no) OVER (PARTITION BY subject_id, hadm_id)),
tests AS (
    SELECT s.stay_id, s.subject_id, s.hadm_id,
           intime IS NULL OR outtime IS NULL AS missing_time,
           outtime < intime AS backwards,
           los IS NULL AS missing_los,
           abs(los - (epoch_us(outtime) - epoch_us(intime)) / 86400e6) > 0.01 AS los_mismatch,
           intime < admittime OR outtime > dischtime AS outside_admission,
           EXISTS (
               FROM first_stay_rows o
               WHERE o.subject_id = s.subject_id AND o.stay_id <> s.stay_id
                 AND s.intime < s.outtime AND s.intime < o.outtime AND o.intime < s.outtime AND o.intime < o.outtime
           ) AS overlap
    FROM first_stay_rows s LEFT JOIN first_admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
)
SELECT stay_id, problem, subject_id, hadm_id
FROM tests UNPIVOT (applies FOR problem IN (missing_time, backwards, missing_los, los_mismatch, outside_admission,
    overlap))
WHERE applies
