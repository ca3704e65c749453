-- with: duplicate_rx_hourly_backfill
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, patient_id, grp, drugs, rx_count
FROM duplicate_rx_hourly_backfill
