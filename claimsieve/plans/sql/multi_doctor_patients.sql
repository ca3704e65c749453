-- with: prescriptions
WITH visits AS (
    SELECT DISTINCT patient_id, grp, doctor_id, ts FROM prescriptions WHERE doctor_id IS NOT NULL
), counted AS (
    SELECT patient_id, grp, visit.ts, count(DISTINCT recent.doctor_id) AS doctors
    FROM visits visit JOIN visits recent USING (patient_id, grp)
    WHERE recent.ts <= visit.ts AND recent.ts > visit.ts - INTERVAL 720 HOUR
    GROUP BY ALL
)
SELECT patient_id, grp, max(doctors) AS peak_doctors, first(ts ORDER BY doctors DESC, ts) AS peak_ts
FROM counted
WHERE doctors > 1
GROUP BY ALL
