-- with: segments, headers
WITH observed AS (
    SELECT message_id, occurrence AS obx_no, patient_id, ts,
           nullif(components[3][1], '') AS obs_code, nullif(fields[5], '') AS obs_text,
           nullif(components[6][1], '') AS obs_unit
    FROM segments JOIN headers USING (message_id)
    WHERE segment_id = 'OBX' AND patient_id IS NOT NULL
), units (unit, metric_unit, factor) AS (
    VALUES ('cm', 'cm', 1), ('in', 'cm', 2.54), ('kg', 'kg', 1), ('lb', 'kg', 0.45359237)
)
SELECT observed.*, try_cast(obs_text AS DOUBLE) * factor AS metric_value, metric_unit
FROM observed
LEFT JOIN units ON unit = obs_unit AND regexp_full_match(obs_text, '[0-9]+(\.[0-9]+)?')
