-- with: keyed_claims
WITH copies AS (
    SELECT amount, (claim_day - unnest(range(7))::INT)::TIMESTAMP AS first_day
    FROM keyed_claims WHERE claim_day IS NOT NULL
)
SELECT timezone('UTC', first_day) AS window_start,
       timezone('UTC', first_day + INTERVAL 7 DAY) AS window_end, count(*) AS claim_count,
       avg(amount) AS mean_amount, stddev_pop(amount) AS sd_amount, mean_amount + sd_amount AS bound
FROM copies
GROUP BY first_day
