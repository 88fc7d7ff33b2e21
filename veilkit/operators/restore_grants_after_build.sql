-- Grants to re-run per rebuilt node from the latest snapshot.
WITH latest AS (
  SELECT s.* FROM grant_snapshots s
  JOIN (SELECT project_name, max(created_timestamp) AS ts FROM grant_snapshots GROUP BY project_name) m
    ON s.project_name = m.project_name AND s.created_timestamp = m.ts
)

SELECT b.run_row_id, b.project_name, l.model_name, l.identity_type, l.identity_name,
       replace(g, '\"', '"') AS statement
FROM build_runs b
JOIN latest l ON l.project_name = b.project_name AND l.model_name = split_part(b.unique_id, '.', 3)
CROSS JOIN unnest(l.grants) AS t(g)
WHERE b.status = 'success' AND b.materialized <> 'ephemeral'
  AND split_part(b.unique_id, '.', 1) IN ('model', 'seed', 'snapshot')
  AND EXISTS (SELECT 1 FROM db_identities i WHERE i.identity_type = l.identity_type
                AND i.identity_name = l.identity_name)
