-- uses: sepsis_cohort, clean_stays
WITH occupants AS (
    FROM (
        FROM clean_stays WHERE stay_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY line_no) = 1
    )
    WHERE intime < outtime
), others AS (
    SELECT c.stay_id, c.intime AS entry, o.intime >= c.intime AS arrives,
           greatest(o.intime, c.intime) AS since, least(o.outtime, c.intime + INTERVAL 24 HOURS) AS until
    FROM sepsis_cohort c
    JOIN occupants o ON o.first_careunit = c.first_careunit AND o.stay_id <> c.stay_id
    WHERE o.outtime > c.intime AND o.intime < c.intime + INTERVAL 24 HOURS
), figures AS (
    SELECT stay_id, count(*) FILTER (since = entry) AS entry_load,
           max((SELECT count(*) FROM others b WHERE b.stay_id = a.stay_id AND b.since <= a.since AND a.since < b.until))
               AS peak_load,
           sum(epoch_us(until) - epoch_us(since)) / 86400e6 AS mean_load, count(*) FILTER (arrives) AS arrival_count
    FROM others a
    GROUP BY stay_id
)
SELECT stay_id, first_careunit, coalesce(entry_load, zero) AS entry_load, coalesce(peak_load, zero) AS peak_load,
       coalesce(mean_load, zero) AS mean_load, coalesce(arrival_count, zero) AS arrival_count
FROM (SELECT *, if(intime IS NULL OR first_careunit IS NULL, NULL, 0) AS zero FROM sepsis_cohort)
LEFT JOIN figures USING (stay_id)
