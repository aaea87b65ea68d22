-- Gold patient summary: exact half-up vital means over silver readings, history lists joined on.
-- Means are computed from integer sums of fixed-point units: floor((2*10^d*U + n*10^s) / (2*n*10^s)) / 10^d.
WITH silver AS (
    {silver_readings}
), units AS (
    SELECT patient_id,
           CAST(round(heart_rate * 10) AS HUGEINT) AS hr, CAST(round(systolic_bp * 10) AS HUGEINT) AS sbp,
           CAST(round(diastolic_bp * 10) AS HUGEINT) AS dbp, CAST(round(spo2 * 10) AS HUGEINT) AS sp,
           CAST(round(temperature * 100) AS HUGEINT) AS tp, CAST(round(respiratory_rate * 10) AS HUGEINT) AS rr,
           CAST(round(risk_score * 100) AS HUGEINT) AS rk, risk_score
    FROM silver
), vitals AS (
    SELECT patient_id,
           ((20 * sum(hr) + count(*) * 10) // (20 * count(*))) / 10.0 AS avg_heart_rate,
           ((20 * sum(sbp) + count(*) * 10) // (20 * count(*))) / 10.0 AS avg_systolic_bp,
           ((20 * sum(dbp) + count(*) * 10) // (20 * count(*))) / 10.0 AS avg_diastolic_bp,
           ((20 * sum(sp) + count(*) * 10) // (20 * count(*))) / 10.0 AS avg_spo2,
           ((200 * sum(tp) + count(*) * 100) // (200 * count(*))) / 100.0 AS avg_temperature,
           ((20 * sum(rr) + count(*) * 10) // (20 * count(*))) / 10.0 AS avg_respiratory_rate,
           max(risk_score) AS max_risk_score,
           ((200 * sum(rk) + count(*) * 100) // (200 * count(*))) / 100.0 AS avg_risk_score,
           count(*) AS vital_count
    FROM units GROUP BY patient_id
), hist AS (
    SELECT patient_id, count(*) AS history_count,
           coalesce(string_agg(diagnosis, ', ' ORDER BY record_date NULLS FIRST, diagnosis), '') AS diagnoses,
           coalesce(string_agg(medication, ', ' ORDER BY record_date NULLS FIRST, medication), '') AS medications
    FROM history_records GROUP BY patient_id
)
SELECT v.*, h.history_count, h.diagnoses, h.medications
FROM vitals v LEFT JOIN hist h ON v.patient_id IS NOT DISTINCT FROM h.patient_id
