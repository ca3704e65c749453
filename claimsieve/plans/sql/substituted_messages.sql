-- with: segments, prescriptions
WITH firsts AS (
    SELECT * FROM prescriptions QUALIFY rxe_no = min(rxe_no) OVER (PARTITION BY message_id)
), choices AS (
    SELECT message_id, rxe_drug AS old_drug, min(drug_name) AS new_drug
    FROM firsts JOIN drug_synonyms USING (grp)
    WHERE is_listed AND drug_name <> rxe_drug
    GROUP BY ALL
)
SELECT message_id, old_drug, new_drug,
       replace(string_agg(segment_text, chr(13) ORDER BY segment_no), old_drug, new_drug) AS new_text
FROM choices JOIN segments USING (message_id)
GROUP BY message_id, old_drug, new_drug
