-- Latest snapshot grants whose object or identity is gone.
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
)

SELECT DISTINCT ON (project_name, database_name, schema_name, model_name, identity_type, identity_name)
       project_name, database_name, schema_name, model_name, identity_type, identity_name, reason
FROM (
  SELECT l.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM objects o WHERE o.database_name = l.database_name
                                 AND o.schema_name = l.schema_name AND o.model_name = l.model_name)
                THEN 'object_missing'
              WHEN NOT EXISTS (SELECT 1 FROM objects o WHERE o.database_name = l.database_name
                                 AND o.schema_name = l.schema_name AND o.model_name = l.model_name
                                 AND o.object_kind = CASE WHEN lower(l.materialization) = 'view'
                                                     THEN 'view' ELSE 'table' END)
                THEN 'kind_mismatch'
              WHEN NOT EXISTS (SELECT 1 FROM idents i WHERE i.identity_type = l.identity_type
                                 AND i.identity_name = l.identity_name)
                THEN 'identity_missing' END AS reason
  FROM latest l WHERE len(grants) > 0)
WHERE reason IS NOT NULL
ORDER BY project_name, database_name, schema_name, model_name, identity_type, identity_name,
         CASE reason WHEN 'object_missing' THEN 0 WHEN 'kind_mismatch' THEN 1 ELSE 2 END
