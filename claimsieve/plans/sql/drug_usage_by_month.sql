-- with: prescriptions
WITH monthly AS (
    SELECT *, date_trunc('month', timezone('UTC', ts))::DATE AS rx_month FROM prescriptions
), whole AS (
    SELECT rx_month, grp, count(*) AS group_rx, count(DISTINCT patient_id) AS group_patients
    FROM monthly GROUP BY ALL
)
SELECT rx_month, rxe_drug, grp, count(*) AS rx_count, count(DISTINCT patient_id) AS patient_count,
       group_patients, count(*) / group_rx AS name_share
FROM monthly JOIN whole USING (rx_month, grp)
GROUP BY rx_month, rxe_drug, grp, group_patients, group_rx
