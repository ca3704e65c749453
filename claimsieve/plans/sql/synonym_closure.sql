WITH RECURSIVE overlapping AS (
    SELECT DISTINCT one.grp, other.grp AS other_grp
    FROM drug_synonyms one JOIN drug_synonyms other USING (drug_name)
), reached AS (
    SELECT grp, other_grp FROM overlapping
    UNION
    SELECT reached.grp, overlapping.other_grp
    FROM reached JOIN overlapping ON overlapping.grp = reached.other_grp
), families AS (
    SELECT reached.grp, min(drug_name) AS family, count(DISTINCT drug_name) AS name_count,
           count(DISTINCT other_grp) AS set_count
    FROM reached JOIN drug_synonyms ON drug_synonyms.grp = other_grp
    GROUP BY ALL
)
SELECT DISTINCT drug_name, family, name_count, set_count
FROM drug_synonyms JOIN families USING (grp)
