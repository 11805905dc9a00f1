SELECT (row_number() OVER (
           ORDER BY storetime NULLS LAST, stay_id NULLS LAST, itemid NULLS LAST, charttime NULLS LAST, value NULLS LAST,
                    valuenum NULLS LAST, valueuom NULLS LAST, hadm_id NULLS LAST, subject_id NULLS LAST
       ))::INTEGER AS row_no, *
FROM chartevents
QUALIFY row_no <= 5
