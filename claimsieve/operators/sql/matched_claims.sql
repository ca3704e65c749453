-- with: keyed_claims, prescriptions
-- Every claim with the latest prescription of its patient in the hour up to it, if any.
SELECT id, claim.patient_id, amount, message_id, rxe_no, rxe_drug, grp, rx_place
FROM keyed_claims claim
LEFT JOIN prescriptions rx
       ON rx.patient_id = patient_key AND ts <= created_at AND ts > created_at - INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, message_id DESC, rxe_no) = 1
