-- uses: cohort_events, study_settings
FROM cohort_events WHERE charttime BETWEEN intime AND intime + to_hours((SELECT window_hours FROM study_settings))
