-- Prehospital intervals per dispatch in whole minutes, truncated toward zero.
SELECT dispatch_id, patient_id, dispatch_time, triage_level,
       trunc(date_diff('second', dispatch_time, arrival_scene_time) / 60.0)::BIGINT AS response_time_min,
       trunc(date_diff('second', arrival_scene_time, departure_scene_time) / 60.0)::BIGINT AS scene_time_min,
       trunc(date_diff('second', departure_scene_time, arrival_hospital_time) / 60.0)::BIGINT AS transport_time_min,
       trunc(date_diff('second', dispatch_time, arrival_hospital_time) / 60.0)::BIGINT AS total_prehospital_min
FROM dispatches
