-- Each typed event with each cohort stay that its id points to, whatever its time.
-- uses: typed_events, sepsis_cohort
SELECT c.stay_id, c.intime, c.outtime, e.*
FROM typed_events e JOIN sepsis_cohort c ON c.stay_id = e.link_id
WHERE e.source <> 'lab'
UNION ALL
SELECT c.stay_id, c.intime, c.outtime, e.*
FROM typed_events e JOIN sepsis_cohort c ON c.hadm_id = e.link_id
WHERE e.source = 'lab'
