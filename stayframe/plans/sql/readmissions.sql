-- uses: sepsis_cohort, first_stay_rows
WITH first_admissions AS (FROM admissions QUALIFY line_no = min(line_no) OVER (PARTITION BY hadm_id)),
next_visits AS (
    SELECT *,
           (
               SELECT min({'began': s.intime, 'id': s.stay_id}) FROM first_stay_rows s
               WHERE s.subject_id = c.subject_id AND s.stay_id <> c.stay_id AND s.intime > c.outtime
           ) AS icu,
           (
               SELECT min({'began': a.admittime, 'id': a.hadm_id}) FROM first_admissions a
               WHERE a.subject_id = c.subject_id AND a.hadm_id <> c.hadm_id AND a.admittime > c.dischtime
           ) AS hospital
    FROM sepsis_cohort c
)
SELECT stay_id, subject_id, icu.id AS next_stay_id, epoch(icu.began - outtime) / 3600 AS hours_to_next_stay,
       hospital.id AS next_hadm_id, epoch(hospital.began - dischtime) / 86400 AS days_to_next_admission,
       coalesce(days_to_next_admission <= 30, false) AS readmitted_30d
FROM next_visits
