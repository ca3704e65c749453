-- with: messages_publish
WITH billed AS (
    SELECT DISTINCT order_id, patient_id, amount, ordered_at AS created_at
    FROM rx_orders WHERE patient_id IS NOT NULL AND amount IS NOT NULL
)
SELECT order_id, raw, patient_id, amount, created_at
FROM messages_publish FULL JOIN billed USING (order_id)
