-- with: prescriptions
WITH steps AS (
    SELECT patient_id, grp, lag(rxe_drug) OVER in_order AS from_drug, rxe_drug AS to_drug,
           ts < lag(ts) OVER in_order + INTERVAL 1 HOUR AS is_quick
    FROM prescriptions
    WINDOW in_order AS (PARTITION BY patient_id, grp ORDER BY rx_place)
)
SELECT from_drug, to_drug, grp, count(*) AS switch_count,
       count(DISTINCT patient_id) AS patient_count, count(*) FILTER (is_quick) AS quick_count
FROM steps
WHERE from_drug <> to_drug
GROUP BY ALL
