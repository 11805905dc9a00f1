-- uses: candidate_columns
SELECT column_name, source, stays AS stay_count, gaps AS missing_count, gaps / stays AS missing_rate, dropped
FROM candidate_columns
