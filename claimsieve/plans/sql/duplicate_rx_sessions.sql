-- with: prescriptions
WITH pauses AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY patient_id, grp ORDER BY rx_place) + INTERVAL 1 HOUR
        AS follows_pause
    FROM prescriptions
), episodes AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY patient_id, grp ORDER BY rx_place)
        AS episode
    FROM pauses
)
SELECT patient_id, grp, min(ts) AS first_ts, max(ts) AS last_ts,
       list(DISTINCT rxe_drug ORDER BY rxe_drug) AS drugs, count(*) AS rx_count
FROM episodes
GROUP BY patient_id, grp, episode
HAVING len(drugs) > 1
