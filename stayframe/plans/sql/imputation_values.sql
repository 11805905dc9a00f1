-- uses: candidate_columns
SELECT column_name, if(is_text, 'categorical', 'numeric') AS kind, middle AS fill_number,
       if(is_text, 'null', NULL) AS fill_text, stays - gaps AS present_count, gaps AS filled_count
FROM candidate_columns
WHERE NOT dropped
