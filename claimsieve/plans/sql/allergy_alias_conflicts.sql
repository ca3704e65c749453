-- with: segments, headers, drug_groups, prescriptions
WITH reports AS (
    SELECT patient_id, components[3][2] AS allergen, coalesce(grp, components[3][2]) AS grp,
           ts AS reported_ts
    FROM segments JOIN headers USING (message_id)
    LEFT JOIN drug_groups ON drug_name = components[3][2]
    WHERE segment_id = 'AL1' AND components[3][2] <> ''
)
SELECT message_id, rxe_no, patient_id, rxe_drug, allergen, reported_ts
FROM prescriptions JOIN reports USING (patient_id, grp)
WHERE reported_ts <= ts
QUALIFY row_number() OVER (PARTITION BY rx_place ORDER BY reported_ts, allergen) = 1
