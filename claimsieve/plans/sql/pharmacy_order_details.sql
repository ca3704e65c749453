-- with: segments, prescriptions
WITH stretches AS (
    SELECT *, count_if(segment_id = 'RXE')
        OVER (PARTITION BY message_id ORDER BY segment_no) AS orders_so_far
    FROM segments
), controls AS (
    SELECT message_id, orders_so_far + 1 AS rxe_no, last(fields[1] ORDER BY segment_no) AS control
    FROM stretches WHERE segment_id = 'ORC' GROUP BY ALL
), routes AS (
    SELECT message_id, orders_so_far AS rxe_no, first(components[1][2] ORDER BY segment_no) AS way
    FROM stretches WHERE segment_id = 'RXR' GROUP BY ALL
)
SELECT message_id, prescriptions.rxe_no, drug_code,
       try_cast(regexp_extract(fields[3], '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS dose,
       nullif(components[5][1], '') AS dose_unit,
       try_cast(regexp_extract(fields[10], '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS quantity,
       nullif(split_part(components[1][2], '&', 1), '') AS frequency,
       regexp_extract_all(split_part(coalesce(components[1][2], ''), '&', 2), '[^,]+') AS give_times,
       CASE WHEN regexp_full_match(components[1][4], '[0-9]{12}') AND components[1][4] >= '0001'
            THEN try_strptime(components[1][4], '%Y%m%d%H%M') END AS start_at,
       nullif(control, '') AS order_control, nullif(way, '') AS route
FROM prescriptions
LEFT JOIN controls USING (message_id, rxe_no)
LEFT JOIN routes USING (message_id, rxe_no)
