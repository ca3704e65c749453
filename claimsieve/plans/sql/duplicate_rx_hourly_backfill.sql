-- with: prescriptions
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS window_start, patient_id, grp,
       list(DISTINCT rxe_drug ORDER BY rxe_drug) AS drugs, count(*) AS rx_count,
       list(DISTINCT message_id ORDER BY message_id) AS message_ids
FROM prescriptions
GROUP BY ALL
HAVING len(drugs) > 1
