-- Distinct diagnoses and medications per patient in order of first appearance (null dates first).
WITH firsts AS (
    SELECT patient_id, kind, value,
           bool_or(record_date IS NULL) AS undated, min(record_date) AS first_date
    FROM (
        SELECT patient_id, record_date, 'd' AS kind, diagnosis AS value FROM history_records
        UNION ALL
        SELECT patient_id, record_date, 'm' AS kind, medication AS value FROM history_records
    ) WHERE value IS NOT NULL
    GROUP BY patient_id, kind, value
), lists AS (
    SELECT patient_id,
           string_agg(value, ', ' ORDER BY CASE WHEN undated THEN 0 ELSE 1 END,
                      CASE WHEN undated THEN NULL ELSE first_date END NULLS FIRST, value)
               FILTER (WHERE kind = 'd') AS diagnoses,
           string_agg(value, ', ' ORDER BY CASE WHEN undated THEN 0 ELSE 1 END,
                      CASE WHEN undated THEN NULL ELSE first_date END NULLS FIRST, value)
               FILTER (WHERE kind = 'm') AS medications
    FROM firsts GROUP BY patient_id
), counts AS (SELECT patient_id, count(*) AS history_count FROM history_records GROUP BY patient_id)
SELECT c.patient_id, c.history_count, coalesce(l.diagnoses, '') AS diagnoses,
       coalesce(l.medications, '') AS medications
FROM counts c LEFT JOIN lists l ON c.patient_id IS NOT DISTINCT FROM l.patient_id
