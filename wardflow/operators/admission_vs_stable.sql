-- Each patient's first five and last five timed silver readings.
WITH silver AS ({silver_readings}),
ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp", heart_rate, systolic_bp, diastolic_bp,
                           spo2, temperature, respiratory_rate) AS first_seq,
        row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp" DESC, heart_rate, systolic_bp,
                           diastolic_bp, spo2, temperature, respiratory_rate) AS last_seq
    FROM silver WHERE "timestamp" IS NOT NULL
)
SELECT patient_id, 'first' AS phase, CAST(first_seq AS INTEGER) AS seq, "timestamp", heart_rate, systolic_bp,
       diastolic_bp, spo2, temperature, respiratory_rate FROM ordered WHERE first_seq <= 5
UNION ALL
SELECT patient_id, 'last', CAST(last_seq AS INTEGER), "timestamp", heart_rate, systolic_bp, diastolic_bp, spo2,
       temperature, respiratory_rate FROM ordered WHERE last_seq <= 5
