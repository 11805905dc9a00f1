-- uses: sepsis_cohort, candidate_cells, candidate_columns
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY outcome) AS group_size
    FROM (
        SELECT stay_id, 'all' AS outcome FROM sepsis_cohort
        UNION ALL SELECT stay_id, 'died' FROM sepsis_cohort WHERE hospital_expire_flag = 1
        UNION ALL SELECT stay_id, 'survived' FROM sepsis_cohort WHERE hospital_expire_flag = 0
    )
)
SELECT outcome, column_name, if(is_text, coalesce(text_value, 'null'), '') AS level,
       count(*) FILTER (is_text OR num_value IS NOT NULL) AS stay_count,
       count(*) FILTER (is_text OR num_value IS NOT NULL) / any_value(group_size) AS stay_share,
       avg(num_value) AS mean_value, quantile_cont(num_value, 0.25) AS q1, median(num_value) AS median_value,
       quantile_cont(num_value, 0.75) AS q3
FROM members JOIN candidate_cells USING (stay_id) JOIN candidate_columns USING (column_name)
WHERE column_name NOT IN ('hospital_expire_flag', 'sepsis_flag')
GROUP BY ALL
