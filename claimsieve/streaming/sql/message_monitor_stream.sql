-- with: texts
SELECT message_id, ts, raw FROM texts
