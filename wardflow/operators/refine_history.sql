-- History rows with the first bracketed diagnosis code split from the code-free text.
SELECT patient_id, record_date, hospital, department, diagnosis, medication,
       nullif(regexp_extract(diagnosis, '\(([A-Z][0-9]+\.?[0-9]*)\)', 1), '') AS icd_code,
       regexp_replace(diagnosis, '\s*\(([A-Z][0-9]+\.?[0-9]*)\)', '', 'g') AS diagnosis_clean
FROM history_records
