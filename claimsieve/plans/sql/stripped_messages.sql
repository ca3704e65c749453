-- with: texts
SELECT message_id, regexp_replace(raw, '[|^~\\&]', '', 'g') AS stripped,
       (length(raw) - length(stripped))::INT AS removed_count
FROM texts
