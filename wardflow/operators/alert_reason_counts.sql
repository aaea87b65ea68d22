-- Clean readings per patient and breached alert threshold, with the first and last alert time.
WITH silver AS ({silver_readings}),
reasons AS (
    SELECT patient_id, "timestamp", 'spo2' AS reason FROM silver WHERE spo2 < 90
    UNION ALL SELECT patient_id, "timestamp", 'heart_rate' FROM silver WHERE heart_rate > 120
    UNION ALL SELECT patient_id, "timestamp", 'temperature' FROM silver WHERE temperature > 38.5
    UNION ALL SELECT patient_id, "timestamp", 'respiratory_rate' FROM silver WHERE respiratory_rate > 25
)
SELECT patient_id, reason, count(*) AS alert_count, min("timestamp") AS first_alert_at,
       max("timestamp") AS last_alert_at
FROM reasons GROUP BY patient_id, reason
