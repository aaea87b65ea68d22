-- The 100 gold patients with the highest maximum risk; ties to the smaller patient_id, a null id last.
WITH gold AS ({gold_patient_summary})
SELECT patient_id, avg_heart_rate, avg_systolic_bp, avg_diastolic_bp, avg_spo2, avg_temperature,
       avg_respiratory_rate, max_risk_score, diagnoses, medications
FROM gold ORDER BY max_risk_score DESC NULLS LAST, patient_id ASC NULLS LAST LIMIT 100
