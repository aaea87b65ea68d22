-- Extended per-patient statistics over strictly filtered readings; means exact, rounded half up.
WITH strict AS ({strict_readings})
SELECT patient_id, count(*) AS total_measurements,
       ((20 * sum(CAST(round(heart_rate * 10) AS HUGEINT)) + count(*) * 10) // (20 * count(*))) / 10.0 AS hr_mean,
       min(heart_rate) AS hr_min, max(heart_rate) AS hr_max,
       ((20 * sum(CAST(round(spo2 * 10) AS HUGEINT)) + count(*) * 10) // (20 * count(*))) / 10.0 AS spo2_mean,
       min(spo2) AS spo2_min, max(spo2) AS spo2_max,
       ((20 * sum(CAST(round(systolic_bp * 10) AS HUGEINT)) + count(*) * 10) // (20 * count(*))) / 10.0 AS sbp_mean,
       ((20 * sum(CAST(round(diastolic_bp * 10) AS HUGEINT)) + count(*) * 10) // (20 * count(*))) / 10.0 AS dbp_mean,
       ((20 * sum(CAST(round(respiratory_rate * 10) AS HUGEINT)) + count(*) * 10) // (20 * count(*))) / 10.0 AS rr_mean,
       ((200 * sum(CAST(round(temperature * 100) AS HUGEINT)) + count(*) * 100) // (200 * count(*))) / 100.0 AS temp_mean,
       max(temperature) AS temp_max,
       ((20 * sum(CAST(round(severity_index * 10) AS HUGEINT)) + count(*) * 10) // (20 * count(*))) / 10.0 AS severity_mean,
       max(severity_index) AS severity_max,
       count(*) FILTER (WHERE alert_flag) AS alert_count,
       count(*) FILTER (WHERE severity_band = 'CRITICAL') AS critical_count
FROM strict GROUP BY patient_id
