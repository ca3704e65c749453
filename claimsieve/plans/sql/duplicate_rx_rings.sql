-- with: close_pairs
-- Every member keeps the smallest doctor that it has heard of and passes it on to its neighbours.
WITH RECURSIVE ties AS (
    SELECT DISTINCT later.patient_id, unnest([earlier.doctor_id, later.doctor_id]) AS doctor_id
    FROM close_pairs
), links (kind, id, other_kind, other_id) AS (
    SELECT 'doctor', doctor_id, 'patient', patient_id FROM ties WHERE doctor_id IS NOT NULL
    UNION ALL
    SELECT 'patient', patient_id, 'doctor', doctor_id FROM ties WHERE doctor_id IS NOT NULL
), members (member_kind, member_id, ring_id) USING KEY (member_kind, member_id) AS (
    SELECT kind, id, min(if(kind = 'doctor', id, other_id)) FROM links GROUP BY ALL
    UNION ALL
    SELECT other_kind, other_id, min(news.ring_id)
    FROM members news
    JOIN links ON kind = news.member_kind AND id = news.member_id
    JOIN recurring.members known ON known.member_kind = other_kind AND known.member_id = other_id
    WHERE news.ring_id < known.ring_id
    GROUP BY ALL
)
SELECT *, count(*) FILTER (member_kind = 'doctor') OVER (PARTITION BY ring_id) AS doctor_count,
       count(*) FILTER (member_kind = 'patient') OVER (PARTITION BY ring_id) AS patient_count
FROM members
