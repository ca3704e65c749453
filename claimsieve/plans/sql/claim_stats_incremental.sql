-- with: keyed_claims
WITH monthly AS (
    SELECT amount, date_trunc('month', claim_day)::DATE AS claim_month FROM keyed_claims
), loads AS (
    SELECT claim_month AS load_month, count(*) AS new_claims
    FROM monthly WHERE claim_month IS NOT NULL GROUP BY ALL
)
SELECT load_month, new_claims, count(*) AS claim_count, avg(amount) AS mean_amount,
       stddev_pop(amount) AS sd_amount, mean_amount + sd_amount AS bound
FROM loads JOIN monthly ON claim_month IS NULL OR claim_month <= load_month
GROUP BY load_month, new_claims
