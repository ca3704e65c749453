-- with: persons
SELECT *, count(*) OVER (PARTITION BY master_id) AS cluster_size FROM persons
