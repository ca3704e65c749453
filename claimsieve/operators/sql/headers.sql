-- with: texts, segments
-- Every message with the values of its first MSH, PID, PV1 and MRG segments.
WITH firsts AS (SELECT * FROM segments WHERE occurrence = 1)
SELECT texts.*,
       nullif(msh.components[3][1], '') AS sender,
       nullif(msh.components[8][1], '') AS message_type,
       nullif(msh.fields[9], '') AS control_id,
       nullif(msh.components[11][1], '') AS hl7_version,
       nullif(pid.components[2][1], '') AS patient_id,
       nullif(pid.components[3][1], '') AS patient_id_internal,
       nullif(pid.components[5][1], '') AS family_name,
       nullif(pid.components[5][2], '') AS given_name,
       nullif(pid.fields[7], '') AS birth_text,
       nullif(pid.fields[8], '') AS sex,
       nullif(pid.components[11][3], '') AS town,
       nullif(pv1.components[7][1], '') AS doctor_id,
       nullif(mrg.components[1][1], '') AS earlier_patient_id
FROM texts
LEFT JOIN firsts msh ON msh.message_id = texts.message_id AND msh.segment_id = 'MSH'
LEFT JOIN firsts pid ON pid.message_id = texts.message_id AND pid.segment_id = 'PID'
LEFT JOIN firsts pv1 ON pv1.message_id = texts.message_id AND pv1.segment_id = 'PV1'
LEFT JOIN firsts mrg ON mrg.message_id = texts.message_id AND mrg.segment_id = 'MRG'
