-- uses: typed_events
SELECT source, link_id, itemid, charttime, count(*) AS row_count, count(DISTINCT value) AS value_count,
       min(value) AS min_value, max(value) AS max_value,
       first(value ORDER BY storetime DESC NULLS LAST, value DESC) AS final_value
FROM typed_events
GROUP BY ALL
HAVING count(*) > 1
