-- Silver readings: complete, plausible, risk-scored, one row per reading key.
WITH plausible AS (
    SELECT patient_id, "timestamp", heart_rate, systolic_bp, diastolic_bp, spo2, temperature,
           respiratory_rate, risk_score AS severity_index
    FROM vital_readings
    WHERE heart_rate IS NOT NULL AND NOT isnan(heart_rate)
      AND systolic_bp IS NOT NULL AND NOT isnan(systolic_bp)
      AND diastolic_bp IS NOT NULL AND NOT isnan(diastolic_bp)
      AND spo2 IS NOT NULL AND NOT isnan(spo2)
      AND temperature IS NOT NULL AND NOT isnan(temperature)
      AND respiratory_rate IS NOT NULL AND NOT isnan(respiratory_rate)
      AND heart_rate BETWEEN 20 AND 250 AND systolic_bp BETWEEN 50 AND 300
      AND diastolic_bp BETWEEN 20 AND 200 AND spo2 BETWEEN 50 AND 100
      AND temperature BETWEEN 30 AND 45 AND respiratory_rate BETWEEN 4 AND 60
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, "timestamp", heart_rate, systolic_bp
        ORDER BY diastolic_bp NULLS FIRST, spo2 NULLS FIRST, temperature NULLS FIRST,
                 respiratory_rate NULLS FIRST, severity_index NULLS FIRST) AS rn
    FROM plausible
)
SELECT patient_id, "timestamp", heart_rate, systolic_bp, diastolic_bp, spo2, temperature,
       respiratory_rate, severity_index,
       (CASE WHEN heart_rate > 150 THEN 3 WHEN heart_rate > 120 THEN 2
             WHEN heart_rate > 100 THEN 1 WHEN heart_rate < 50 THEN 2 ELSE 0 END
      + CASE WHEN systolic_bp > 180 THEN 3 WHEN systolic_bp > 160 THEN 2
             WHEN systolic_bp > 140 THEN 1 WHEN systolic_bp < 80 THEN 3 ELSE 0 END
      + CASE WHEN spo2 < 85 THEN 4 WHEN spo2 < 90 THEN 3 WHEN spo2 < 94 THEN 1 ELSE 0 END
       ) / 10.0 AS risk_score
FROM ranked
WHERE rn = 1
