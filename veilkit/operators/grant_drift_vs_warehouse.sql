-- Published grants that are not held, and held ones on governed tables that were not published.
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
held AS (
  SELECT DISTINCT database_name, schema_name, table_name, upper(privilege) AS privilege, grantee, grantee_type
  FROM db_grants
),
published AS (
  SELECT DISTINCT database_name, schema_name,
         CASE WHEN NOT starts_with(g, 'GRANT USAGE ON SCHEMA ') THEN model_name END AS table_name,
         split_part(g, ' ', 2) AS privilege, identity_name AS grantee, identity_type AS grantee_type
  FROM prev_live, unnest(grants) AS t(g)
),
governed AS (
  SELECT DISTINCT l.database_name, l.schema_name, l.model_name AS table_name FROM latest l
  JOIN objects o ON o.database_name = l.database_name AND o.schema_name = l.schema_name AND o.model_name = l.model_name
   AND o.object_kind = CASE WHEN lower(l.materialization) = 'view' THEN 'view' ELSE 'table' END
)
SELECT *, 'removed' AS drift FROM (SELECT * FROM published EXCEPT SELECT * FROM held)
UNION ALL
SELECT *, 'added' FROM (SELECT h.* FROM held h JOIN governed USING (database_name, schema_name, table_name)
                        EXCEPT SELECT * FROM published)
