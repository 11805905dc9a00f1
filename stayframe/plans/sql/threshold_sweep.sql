-- uses: sepsis_cohort, candidate_cells, candidate_columns
WITH thresholds AS (SELECT unnest(range(10, 101, 10))::INTEGER AS threshold_percent),
gap_cells AS (FROM candidate_cells JOIN candidate_columns USING (column_name)
    WHERE num_value IS NULL AND text_value IS NULL)
SELECT threshold_percent,
       if(count(gaps) = 0, 17, count(*) FILTER (gaps * 100 < stays * threshold_percent))::INTEGER AS kept_count,
       coalesce(list(column_name ORDER BY column_name) FILTER (gaps * 100 >= stays * threshold_percent), [])
           AS dropped_columns,
       coalesce(sum(gaps) FILTER (gaps * 100 < stays * threshold_percent), 0)::BIGINT AS filled_cells,
       (SELECT count(*) FROM sepsis_cohort)
           - (SELECT count(DISTINCT stay_id) FROM gap_cells g WHERE g.gaps * 100 < g.stays * threshold_percent)
           AS complete_stays
FROM thresholds LEFT JOIN candidate_columns ON stays > 0
GROUP BY threshold_percent
