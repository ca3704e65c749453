-- with: drug_groups
WITH sets AS (
    SELECT grp, list(drug_name ORDER BY drug_name) AS members FROM drug_synonyms GROUP BY ALL
)
SELECT DISTINCT order_id, drug_name, grp IS NOT NULL AS is_listed,
       coalesce(members, [drug_name]) AS synonyms,
       list_filter(coalesce(members, []), lambda member: member <> drug_name) AS alternatives
FROM rx_orders LEFT JOIN drug_groups USING (drug_name) LEFT JOIN sets USING (grp)
WHERE drug_name IS NOT NULL
