-- with: prescriptions, pharmacy_order_details
WITH renewals AS (
    SELECT message_id, rxe_no, patient_id, grp, rxe_drug,
           lag(message_id) OVER history AS previous_message_id,
           lag(rxe_drug) OVER history AS previous_drug,
           lag(quantity / nullif(len(give_times), 0)) OVER history AS supply_days,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER history) / 86400e6 AS days_between
    FROM prescriptions JOIN pharmacy_order_details USING (message_id, rxe_no)
    WHERE message_id IN (
        SELECT first(message_id ORDER BY ts, message_id) FROM hl7_messages GROUP BY msg_value)
    WINDOW history AS (PARTITION BY patient_id, grp ORDER BY rx_place)
)
SELECT * FROM renewals WHERE days_between >= 1 / 24 AND days_between < 0.75 * supply_days
