-- with: prescriptions
SELECT patient_id, grp, list(DISTINCT rxe_drug ORDER BY rxe_drug) AS drugs,
       count(DISTINCT rxe_drug) AS name_count, count(*) AS rx_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM prescriptions
GROUP BY ALL
HAVING name_count > 1
