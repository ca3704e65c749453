WITH covered AS (
    SELECT *, coalesce(created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00', true) AS is_old FROM claims
), judged AS (
    SELECT *, (SELECT avg(amount) + stddev_pop(amount) FROM covered WHERE is_old) AS old_bound,
           (SELECT avg(amount) + stddev_pop(amount) FROM covered) AS new_bound
    FROM covered
)
SELECT id, patient_id, amount, old_bound, new_bound,
       CASE WHEN NOT is_old THEN 'new_claim'
            WHEN amount::DOUBLE > new_bound THEN 'now_flagged'
            ELSE 'withdrawn' END AS change_kind
FROM judged
WHERE (is_old AND amount::DOUBLE > old_bound) <> (amount::DOUBLE > new_bound)
