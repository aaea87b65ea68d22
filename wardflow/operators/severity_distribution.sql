-- Strict readings per severity band with their share; the four bands always listed, a null band when it occurs.
WITH strict AS ({strict_readings}),
bands AS (SELECT * FROM (VALUES ('LOW'), ('MODERATE'), ('HIGH'), ('CRITICAL')) AS b(severity_band)),
counts AS (SELECT severity_band, count(*) AS n FROM strict GROUP BY severity_band),
merged AS (
    SELECT b.severity_band, coalesce(c.n, 0) AS reading_count FROM bands b
    LEFT JOIN counts c ON b.severity_band = c.severity_band
    UNION ALL SELECT NULL, n FROM counts WHERE severity_band IS NULL
)
SELECT severity_band, reading_count,
       coalesce(((2000 * reading_count + (SELECT count(*) FROM strict)) // (2 * (SELECT count(*) FROM strict))) / 10.0, 0.0)
           AS percent
FROM merged
