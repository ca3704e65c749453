-- Each step carries the list of the amounts that remain.
WITH RECURSIVE steps AS (
    SELECT 1 AS round_no, list(amount::DOUBLE) AS amounts FROM claims HAVING count(*) > 0
    UNION ALL
    SELECT round_no + 1, list_filter(amounts, lambda amount: amount <= bound)
    FROM (SELECT *, list_avg(amounts) + 3 * list_stddev_pop(amounts) AS bound FROM steps)
    WHERE list_max(amounts) > bound
)
SELECT round_no, len(amounts) AS claim_count, list_avg(amounts) AS mean_amount, bound,
       len(list_filter(amounts, lambda amount: amount > bound)) AS removed_count
FROM (SELECT *, list_avg(amounts) + 3 * list_stddev_pop(amounts) AS bound FROM steps)
