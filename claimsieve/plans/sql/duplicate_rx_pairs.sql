-- with: close_pairs
SELECT earlier.message_id AS first_message_id, earlier.rxe_no AS first_rxe_no,
       later.message_id AS second_message_id, later.rxe_no AS second_rxe_no,
       later.patient_id, later.grp, earlier.rxe_drug AS first_drug, later.rxe_drug AS second_drug,
       epoch_us(later.ts) - epoch_us(earlier.ts) AS gap_micros
FROM close_pairs
