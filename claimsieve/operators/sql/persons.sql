-- with: headers
-- Every patient id with the smallest id that a chain of merges leads to.
WITH RECURSIVE merges AS (
    SELECT patient_id, coalesce(earlier_patient_id, patient_id) AS other_id
    FROM headers
    WHERE patient_id IS NOT NULL
), links AS (
    SELECT patient_id, other_id FROM merges UNION SELECT other_id, patient_id FROM merges
), reached AS (
    SELECT patient_id, patient_id AS other_id FROM links
    UNION
    SELECT reached.patient_id, links.other_id
    FROM reached JOIN links ON links.patient_id = reached.other_id
)
SELECT patient_id, min(other_id) AS master_id FROM reached GROUP BY ALL
