-- Raw readings removed by silver cleaning, with the first rule each failed; non-kept copies count as duplicates.
WITH staged AS (
    SELECT *, CASE
        WHEN heart_rate IS NULL OR isnan(heart_rate) OR systolic_bp IS NULL OR isnan(systolic_bp)
          OR diastolic_bp IS NULL OR isnan(diastolic_bp) OR spo2 IS NULL OR isnan(spo2)
          OR temperature IS NULL OR isnan(temperature)
          OR respiratory_rate IS NULL OR isnan(respiratory_rate) THEN 'null'
        WHEN NOT (heart_rate BETWEEN 20 AND 250 AND systolic_bp BETWEEN 50 AND 300
          AND diastolic_bp BETWEEN 20 AND 200 AND spo2 BETWEEN 50 AND 100
          AND temperature BETWEEN 30 AND 45 AND respiratory_rate BETWEEN 4 AND 60) THEN 'outlier'
        END AS reason
    FROM vital_readings
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, "timestamp", heart_rate, systolic_bp
        ORDER BY diastolic_bp NULLS FIRST, spo2 NULLS FIRST, temperature NULLS FIRST,
                 respiratory_rate NULLS FIRST, risk_score NULLS FIRST) AS rn
    FROM staged WHERE reason IS NULL
)
SELECT patient_id, "timestamp", heart_rate, systolic_bp, diastolic_bp, spo2, temperature, respiratory_rate,
       risk_score, reason FROM staged WHERE reason IS NOT NULL
UNION ALL
SELECT patient_id, "timestamp", heart_rate, systolic_bp, diastolic_bp, spo2, temperature, respiratory_rate,
       risk_score, 'duplicate' FROM ranked WHERE rn > 1
