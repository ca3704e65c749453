-- with: prescriptions
WITH rx AS (
    SELECT rx_place, ts, patient_id, grp, rxe_drug FROM prescriptions
), gaps AS (
    SELECT later.patient_id, min(epoch_us(later.ts) - epoch_us(earlier.ts)) AS gap
    FROM rx earlier
    JOIN rx later ON earlier.patient_id = later.patient_id AND earlier.grp = later.grp
    WHERE earlier.rx_place < later.rx_place AND earlier.rxe_drug <> later.rxe_drug
    GROUP BY later.rx_place, later.patient_id
)
SELECT window_seconds, count(patient_id) AS duplicate_count,
       count(DISTINCT patient_id) AS duplicate_patients
FROM unnest([60, 600, 3600, 86400, 604800, 2592000]::BIGINT[]) AS windows (window_seconds)
LEFT JOIN gaps ON gap < window_seconds * 1000000
GROUP BY window_seconds
