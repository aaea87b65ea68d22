-- Systolic trend over each silver patient's latest ten timed readings (newest minus oldest, in tenths).
WITH silver AS ({silver_readings}),
ranked AS (
    SELECT patient_id, systolic_bp, row_number() OVER (
        PARTITION BY patient_id ORDER BY "timestamp" DESC, heart_rate, systolic_bp, diastolic_bp, spo2,
                                         temperature, respiratory_rate) AS rn
    FROM silver WHERE "timestamp" IS NOT NULL
), latest AS (
    SELECT patient_id, count(*) AS used,
           max(CASE WHEN rn = 1 THEN CAST(round(systolic_bp * 10) AS BIGINT) END) AS newest,
           arg_max(CAST(round(systolic_bp * 10) AS BIGINT), rn) AS oldest
    FROM ranked WHERE rn <= 10 GROUP BY patient_id
), patients AS (SELECT DISTINCT patient_id FROM silver)
SELECT p.patient_id, CAST(coalesce(l.used, 0) AS INTEGER) AS readings_used,
       CASE WHEN coalesce(l.used, 0) >= 2 THEN (l.newest - l.oldest) / 10.0 END AS sbp_delta,
       CASE WHEN coalesce(l.used, 0) >= 2 AND l.newest - l.oldest > 100 THEN 'rising'
            WHEN coalesce(l.used, 0) >= 2 AND l.newest - l.oldest < -100 THEN 'falling'
            ELSE 'stable' END AS trend
FROM patients p LEFT JOIN latest l ON p.patient_id IS NOT DISTINCT FROM l.patient_id
