-- Strictly filtered readings with a 0-100 severity index (device score, else computed exactly in 1/400 units),
-- its right-closed band and the alert flag; every kept input row, repeats included.
WITH kept AS (
    SELECT * FROM vital_readings
    WHERE heart_rate IS NOT NULL AND NOT isnan(heart_rate) AND heart_rate BETWEEN 30 AND 220
      AND systolic_bp IS NOT NULL AND NOT isnan(systolic_bp) AND systolic_bp BETWEEN 60 AND 250
      AND diastolic_bp IS NOT NULL AND NOT isnan(diastolic_bp) AND diastolic_bp BETWEEN 30 AND 150
      AND spo2 IS NOT NULL AND NOT isnan(spo2) AND spo2 BETWEEN 50 AND 100
      AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN 34 AND 42
      AND respiratory_rate IS NOT NULL AND NOT isnan(respiratory_rate) AND respiratory_rate BETWEEN 5 AND 60
), scored AS (
    SELECT *, coalesce(risk_score, ((least(
              greatest(10 * (CAST(round(heart_rate * 10) AS BIGINT) - 1000), 0)
            + greatest(60 * (950 - CAST(round(spo2 * 10) AS BIGINT)), 0)
            + greatest(8 * (CAST(round(temperature * 100) AS BIGINT) - 3750), 0)
            + greatest(30 * (CAST(round(respiratory_rate * 10) AS BIGINT) - 200), 0), 40000) * 20 + 400) // 800) / 10.0
        ) AS severity_index
    FROM kept
)
SELECT patient_id, "timestamp", heart_rate, systolic_bp, diastolic_bp, spo2, temperature, respiratory_rate,
       severity_index,
       CASE WHEN severity_index > -1 AND severity_index <= 20 THEN 'LOW'
            WHEN severity_index > 20 AND severity_index <= 40 THEN 'MODERATE'
            WHEN severity_index > 40 AND severity_index <= 60 THEN 'HIGH'
            WHEN severity_index > 60 AND severity_index <= 200 THEN 'CRITICAL' END AS severity_band,
       (spo2 < 90 OR heart_rate > 120 OR temperature > 38.5 OR respiratory_rate > 25) AS alert_flag
FROM scored
