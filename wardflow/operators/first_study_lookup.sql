-- Each gold patient's first imaging study (earliest date, nulls last, then smallest uid), or the no-study default.
WITH patients AS (SELECT DISTINCT patient_id FROM ({silver_readings})),
ranked AS (
    SELECT patient_id, sop_instance_uid, finding_labels, row_number() OVER (
        PARTITION BY patient_id ORDER BY study_date NULLS LAST, sop_instance_uid) AS rn
    FROM imaging_studies
)
SELECT p.patient_id, r.sop_instance_uid,
       CASE WHEN r.sop_instance_uid IS NULL THEN 'No DICOM available' ELSE r.finding_labels END AS finding_labels
FROM patients p LEFT JOIN ranked r ON p.patient_id IS NOT DISTINCT FROM r.patient_id AND r.rn = 1
