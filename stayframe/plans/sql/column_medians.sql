-- uses: candidate_columns
SELECT column_name, middle AS median FROM candidate_columns WHERE NOT is_text
