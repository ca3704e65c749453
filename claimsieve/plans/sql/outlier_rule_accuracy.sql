WITH factors AS (
    SELECT unnest([0.5, 1, 1.5, 2, 3, 4, 6])::DECIMAL(2, 1) AS k
), levels AS (
    SELECT k, (SELECT avg(amount) FROM claims) + k * (SELECT stddev_pop(amount) FROM claims) AS bound
    FROM factors
), verdicts AS (
    SELECT claim_id AS id, arg_max(is_fraud, review_id) AS is_fraud
    FROM claim_reviews WHERE is_fraud IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT k, bound, is_fraud, amount::DOUBLE > bound AS flagged
    FROM claims JOIN verdicts USING (id), levels
)
SELECT k, bound, count(*) FILTER (flagged AND is_fraud) AS frauds_caught,
       count(*) FILTER (is_fraud AND NOT flagged) AS frauds_missed,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_alarms,
       avg(is_fraud::INT) FILTER (flagged) AS flag_precision,
       avg(flagged::INT) FILTER (is_fraud) AS flag_recall
FROM judged
GROUP BY k, bound
