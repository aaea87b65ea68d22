-- Cleaning funnel: rows in, removed by each rule, rows out.
WITH staged AS (
    SELECT CASE
        WHEN heart_rate IS NULL OR isnan(heart_rate) OR systolic_bp IS NULL OR isnan(systolic_bp)
          OR diastolic_bp IS NULL OR isnan(diastolic_bp) OR spo2 IS NULL OR isnan(spo2)
          OR temperature IS NULL OR isnan(temperature)
          OR respiratory_rate IS NULL OR isnan(respiratory_rate) THEN 'null'
        WHEN NOT (heart_rate BETWEEN 20 AND 250 AND systolic_bp BETWEEN 50 AND 300
          AND diastolic_bp BETWEEN 20 AND 200 AND spo2 BETWEEN 50 AND 100
          AND temperature BETWEEN 30 AND 45 AND respiratory_rate BETWEEN 4 AND 60) THEN 'outlier'
        END AS stage
    FROM vital_readings
), outs AS (SELECT count(*) AS rows_out FROM ({silver_readings}))
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE stage = 'null') AS removed_null,
       count(*) FILTER (WHERE stage = 'outlier') AS removed_outlier,
       count(*) - count(*) FILTER (WHERE stage IS NOT NULL) - (SELECT rows_out FROM outs) AS removed_duplicate,
       (SELECT rows_out FROM outs) AS rows_out
FROM staged
