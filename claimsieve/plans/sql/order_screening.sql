-- with: prescriptions, drug_groups
WITH orders AS (
    SELECT DISTINCT order_id, printf('%07d', patient_id) AS patient_key, drug_name, amount,
           coalesce(grp, drug_name) AS grp
    FROM rx_orders LEFT JOIN drug_groups USING (drug_name)
    WHERE patient_id IS NOT NULL AND drug_name <> ''
), uses AS (
    SELECT patient_key, grp, drug_name, order_id FROM orders
    UNION SELECT patient_id, grp, rxe_drug, NULL FROM prescriptions
), screened AS (
    SELECT order_id, grp,
           coalesce((SELECT list(DISTINCT uses.drug_name ORDER BY uses.drug_name) FROM uses
                     WHERE uses.patient_key = orders.patient_key AND uses.grp = orders.grp
                       AND uses.drug_name <> orders.drug_name
                       AND coalesce(uses.order_id < orders.order_id, true)), []) AS other_names,
           coalesce(amount::DOUBLE > (SELECT avg(amount) + stddev_pop(amount) FROM claims), false)
               AS above_bound
    FROM orders
)
SELECT *, if(len(other_names) > 0 OR above_bound, 'hold', 'release') AS decision FROM screened
