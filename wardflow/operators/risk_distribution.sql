-- Silver readings per risk level.
SELECT CASE WHEN risk_score >= 0.5 THEN 'Critical' WHEN risk_score >= 0.2 THEN 'Warning' ELSE 'Normal' END AS risk_level,
       count(*) AS reading_count
FROM ({silver_readings}) GROUP BY 1
