-- with: headers
SELECT patient_id, max(ts) AS last_ts,
       any_value(family_name ORDER BY ts DESC, message_id DESC) AS family_name,
       any_value(given_name ORDER BY ts DESC, message_id DESC) AS given_name,
       any_value(birth_text ORDER BY ts DESC, message_id DESC) AS birth_text,
       any_value(sex ORDER BY ts DESC, message_id DESC) AS sex,
       any_value(town ORDER BY ts DESC, message_id DESC) AS town
FROM headers
WHERE patient_id IS NOT NULL
GROUP BY ALL
