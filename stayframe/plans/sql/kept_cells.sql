-- uses: candidate_cells, candidate_columns
FROM candidate_cells WHERE column_name IN (SELECT column_name FROM candidate_columns WHERE NOT dropped)
