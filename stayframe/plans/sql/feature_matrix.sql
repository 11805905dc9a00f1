-- uses: sepsis_cohort, feature_cells
PIVOT (SELECT stay_id, feature_name, value FROM sepsis_cohort LEFT JOIN feature_cells USING (stay_id))
ON feature_name IN (
    'apache_ii_score', 'apache_iv_score', 'diastolic_bp', 'glucose', 'heart_rate', 'mean_arterial_pressure',
    'oxygen_saturation', 'respiratory_rate', 'saps_score', 'sofa_score', 'systolic_bp', 'temperature', 'urine_output',
    'albumin', 'alt', 'anion_gap', 'ast', 'base_excess', 'bicarbonate', 'bilirubin_total', 'bun', 'calcium',
    'chloride', 'creatinine', 'hematocrit', 'hemoglobin', 'inr', 'lactate', 'magnesium', 'paco2', 'pao2', 'ph',
    'phosphate', 'platelets', 'potassium', 'pt', 'ptt', 'sodium', 'wbc'
)
USING max(value)
GROUP BY stay_id
