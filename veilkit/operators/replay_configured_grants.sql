-- Distinct stored grants on live objects and identities.
WITH objects AS (
  SELECT table_catalog AS database_name, table_schema AS schema_name, table_name AS model_name,
         CASE WHEN lower(table_type) = 'base table' THEN 'table' ELSE 'view' END AS object_kind
  FROM db_objects
),
idents AS (SELECT DISTINCT identity_type, identity_name FROM db_identities),
latest AS (
  SELECT s.* FROM grant_snapshots s
  JOIN (SELECT project_name, max(created_timestamp) AS ts FROM grant_snapshots GROUP BY project_name) m
    ON s.project_name = m.project_name AND s.created_timestamp = m.ts
),
prev_live AS (
  SELECT l.* FROM latest l
  WHERE EXISTS (SELECT 1 FROM objects o
                WHERE o.database_name = l.database_name AND o.schema_name = l.schema_name
                  AND o.model_name = l.model_name
                  AND o.object_kind = CASE WHEN lower(l.materialization) = 'view' THEN 'view' ELSE 'table' END)
    AND EXISTS (SELECT 1 FROM idents i WHERE i.identity_type = l.identity_type
                                        AND i.identity_name = l.identity_name)
),
prev_privs AS (
  SELECT DISTINCT project_name, database_name, 'grant' AS kind,
         replace(unnest(grants), '\"', '"') AS statement FROM prev_live
  UNION
  SELECT DISTINCT project_name, database_name, 'revoke' AS kind,
         replace(unnest(revokes), '\"', '"') AS statement FROM prev_live
)

SELECT DISTINCT project_name, database_name, statement FROM prev_privs WHERE kind = 'grant'
