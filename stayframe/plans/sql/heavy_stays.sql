SELECT stay_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM chartevents
WHERE stay_id IS NOT NULL
GROUP BY stay_id
QUALIFY row_estimate * 200 >= total_rows
