-- with: segments
SELECT message_id, segment_no, segment_id, occurrence, segment_text FROM segments
