-- with: close_pairs
SELECT later.message_id, later.rxe_no, later.patient_id, later.grp, later.rxe_drug,
       earlier.message_id AS partner_message_id, earlier.rxe_no AS partner_rxe_no,
       earlier.rxe_drug AS partner_drug
FROM close_pairs
QUALIFY earlier.rx_place = max(earlier.rx_place) OVER (PARTITION BY later.rx_place)
