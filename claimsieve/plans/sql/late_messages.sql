SELECT message_id, partition_no, ts,
       max(ts) OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before,
       epoch_us(newest_before) - epoch_us(ts) AS late_micros
FROM hl7_messages
QUALIFY late_micros > 600000000
