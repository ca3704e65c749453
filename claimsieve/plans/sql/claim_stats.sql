SELECT count(*) AS claim_count, avg(amount) AS mean_amount, stddev_pop(amount) AS sd_amount,
       mean_amount + sd_amount AS bound
FROM claims
