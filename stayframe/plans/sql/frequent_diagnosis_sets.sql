-- uses: clean_diagnoses, sepsis_admissions
WITH held AS (
    SELECT DISTINCT hadm_id, icd_version || ':' || left(code, 3) AS item
    FROM clean_diagnoses SEMI JOIN sepsis_admissions USING (hadm_id)
    WHERE icd_version IN ('9', '10') AND length(code) >= 3
),
twos AS (SELECT hadm_id, [a.item, b.item] AS items FROM held a JOIN held b USING (hadm_id) WHERE a.item < b.item),
threes AS (SELECT hadm_id, list_append(items, item) AS items FROM twos JOIN held USING (hadm_id)
    WHERE twos.items[2] < item),
fours AS (SELECT hadm_id, list_append(items, item) FROM threes JOIN held USING (hadm_id) WHERE threes.items[3] < item)
SELECT array_to_string(items, ',') AS code_set, len(items)::INTEGER AS set_size, count(*) AS admission_count,
       count(*) / (SELECT count(*) FROM sepsis_admissions) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
HAVING count(*) >= 3 AND count(*) * 50 >= (SELECT count(*) FROM sepsis_admissions)
