SELECT DISTINCT order_id, 'hl7' AS topic, printf('%07d', patient_id) AS msg_key,
       replace(replace(template_text, '{patient}', msg_key), '{drug}', drug_name) AS raw
FROM rx_orders JOIN message_templates USING (template_id)
WHERE patient_id IS NOT NULL AND drug_name <> ''
