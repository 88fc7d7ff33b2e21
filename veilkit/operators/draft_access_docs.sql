-- The largest folders in which an identity has one access level on every node.
WITH nodes AS (
  SELECT DISTINCT ON (project_name, unique_id)
         project_name, database_name, schema_name, name AS model_name,
         split_part(unique_id, '.', 1) AS model_type, materialized AS materialization,
         replace(original_file_path, '\', '/') AS path, unique_id
  FROM manifest_nodes
  WHERE package_name = project_name
    AND (split_part(unique_id, '.', 1) IN ('seed', 'snapshot')
         OR (split_part(unique_id, '.', 1) = 'model' AND materialized <> 'ephemeral'))
),
node_paths AS (
  SELECT *, '/' || CASE WHEN model_type = 'seed' THEN replace(path, '.csv', '/')
                        ELSE replace(path, '.sql', '/') END AS match_path
  FROM nodes
),
objects AS (
  SELECT table_catalog AS database_name, table_schema AS schema_name, table_name AS model_name,
         CASE WHEN lower(table_type) = 'base table' THEN 'table' ELSE 'view' END AS object_kind
  FROM db_objects
),
idents AS (SELECT DISTINCT identity_type, identity_name FROM db_identities),
held AS (
  SELECT DISTINCT database_name, schema_name, table_name, upper(privilege) AS privilege, grantee, grantee_type
  FROM db_grants
),
tables AS (
  SELECT n.* FROM node_paths n
  WHERE EXISTS (SELECT 1 FROM objects o WHERE o.database_name = n.database_name AND o.schema_name = n.schema_name
                  AND o.model_name = n.model_name AND o.object_kind = CASE WHEN lower(n.materialization) = 'view' THEN 'view' ELSE 'table' END)
),
sets AS (
  SELECT h.database_name, h.schema_name, h.table_name, h.grantee, h.grantee_type, list_sort(list(h.privilege)) AS p
  FROM held h JOIN idents i ON i.identity_type = h.grantee_type AND i.identity_name = h.grantee
  WHERE h.table_name IS NOT NULL GROUP BY ALL
),
levels AS (
  SELECT t.project_name, t.database_name, t.unique_id, t.match_path, s.grantee_type AS identity_type,
         s.grantee AS identity_name,
         CASE WHEN list_contains(p, 'ALL') THEN 'all' WHEN p = ['SELECT'] THEN 'read' WHEN p = ['INSERT', 'UPDATE'] THEN 'write'
              WHEN p = ['INSERT', 'SELECT', 'UPDATE'] THEN 'read_write' END AS access_level
  FROM tables t JOIN sets s ON s.database_name = t.database_name AND s.schema_name = t.schema_name
                           AND s.table_name = t.model_name
),
folders AS (
  SELECT DISTINCT project_name, database_name, match_path[1:i] AS folder
  FROM tables, range(1, length(match_path) + 1) AS t(i) WHERE match_path[i] = '/'
),
size AS (
  SELECT f.*, count(*) AS n FROM folders f JOIN tables t
    ON t.project_name = f.project_name AND t.database_name = f.database_name AND starts_with(t.match_path, f.folder)
  GROUP BY ALL
),
uniform AS (
  SELECT s.project_name, s.database_name, l.identity_type, l.identity_name, s.folder, min(l.access_level) AS access_level
  FROM size s JOIN levels l ON l.project_name = s.project_name AND l.database_name = s.database_name
                           AND starts_with(l.match_path, s.folder) AND l.access_level IS NOT NULL
  GROUP BY s.project_name, s.database_name, l.identity_type, l.identity_name, s.folder, s.n
  HAVING count(*) = s.n AND count(DISTINCT l.access_level) = 1
)
SELECT project_name, database_name, identity_type, identity_name, folder AS rule_path, access_level
FROM uniform u
WHERE NOT EXISTS (SELECT 1 FROM uniform o WHERE o.project_name = u.project_name AND o.database_name = u.database_name
                    AND o.identity_type = u.identity_type AND o.identity_name = u.identity_name
                    AND o.folder <> u.folder AND starts_with(u.folder, o.folder))
