-- with: segments, prescriptions
WITH nameless AS (
    SELECT message_id,
           list(regexp_replace(segment_text, '^(RXE\|[^|]*\|[^|~^]*\^)[A-Za-z]+', '\1')
                ORDER BY segment_no) AS segment_texts
    FROM segments GROUP BY ALL
), named AS (
    SELECT message_id, ts, patient_id, list(rxe_drug ORDER BY rxe_no) AS copy_drugs,
           list((rxe_no, grp) ORDER BY rxe_no) AS numbered_groups
    FROM prescriptions GROUP BY ALL
)
SELECT message_id, first(message_id) OVER alike AS original_message_id, patient_id,
       first(copy_drugs) OVER alike AS original_drugs, copy_drugs
FROM named JOIN nameless USING (message_id)
WINDOW alike AS (PARTITION BY segment_texts, numbered_groups ORDER BY ts, message_id)
QUALIFY original_drugs <> copy_drugs
