-- with: prescriptions
WITH steps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (ORDER BY message_id, rxe_no) AS step
    FROM prescriptions
), arrivals AS (
    SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end,
           max(if(step <> 0 AND step <= 30 * 86400e6 AND ts <= now() + INTERVAL 30 DAY, ts, NULL))
               OVER (ORDER BY message_id, rxe_no) AS clock,
           coalesce(clock >= window_end + INTERVAL 10 MINUTE, false) AS is_late
    FROM steps
)
SELECT 'alert' AS row_kind, window_start, window_end, patient_id, grp,
       list(DISTINCT rxe_drug ORDER BY rxe_drug) AS drugs, count(*) AS rx_count,
       0::BIGINT AS dropped_messages
FROM arrivals WHERE NOT is_late GROUP BY ALL HAVING len(drugs) > 1
UNION ALL
SELECT 'dropped', window_start, window_end, NULL, NULL, [], count(*), count(DISTINCT message_id)
FROM arrivals WHERE is_late GROUP BY window_start, window_end
