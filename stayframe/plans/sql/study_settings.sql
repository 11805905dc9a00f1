-- The settings that differ between dataset versions.
SELECT 1 AS min_los_days, 24 AS window_hours, 70 AS threshold_percent
