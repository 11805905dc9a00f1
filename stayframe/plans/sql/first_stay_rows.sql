-- uses: clean_stays
FROM clean_stays WHERE stay_id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY stay_id)
