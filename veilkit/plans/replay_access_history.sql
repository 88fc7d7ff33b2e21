-- What each applied access document revoked and granted, against the one before it.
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
adocs AS (
  SELECT DISTINCT ON (doc_id) doc_id, project_name, submitted_at, body FROM access_docs
),
parsed AS (
  SELECT doc_id, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM adocs
),
dbs AS (
  SELECT p.doc_id, k AS database_name, json_extract(p.j, '$.databases."' || k || '"') AS dbv
  FROM parsed p, unnest(json_keys(p.j, '$.databases')) AS t(k)
),
secs AS (
  SELECT d.doc_id, d.database_name, s AS section, json_extract(d.dbv, '$."' || s || '"') AS sv
  FROM dbs d, unnest(json_keys(d.dbv)) AS t(s)
  WHERE s IN ('users', 'roles', 'groups')
),
doc_idents AS (
  SELECT s.doc_id, s.database_name,
         CASE s.section WHEN 'users' THEN 'user' WHEN 'roles' THEN 'role' ELSE 'group' END
           AS identity_type,
         n AS identity_name, json_extract(s.sv, '$."' || n || '"') AS tree
  FROM secs s, unnest(json_keys(s.sv)) AS t(n)
),
walk AS (
  WITH RECURSIVE w(doc_id, database_name, identity_type, identity_name, path, node) AS (
    SELECT doc_id, database_name, identity_type, identity_name, '/', tree
    FROM doc_idents WHERE json_type(tree) = 'OBJECT'
    UNION ALL
    SELECT w.doc_id, w.database_name, w.identity_type, w.identity_name, w.path || k || '/',
           json_extract(w.node, '$."' || k || '"')
    FROM w, unnest(json_keys(w.node)) AS t(k)
    WHERE NOT starts_with(k, '+access_level') AND json_type(json_extract(w.node, '$."' || k || '"')) = 'OBJECT'
  )
  SELECT * FROM w
),
items AS (
  SELECT w.doc_id, w.database_name, w.identity_type, w.identity_name, w.path, k AS key,
         json_extract(w.node, '$."' || k || '"') AS v, list_position(json_keys(w.node), k) AS place
  FROM walk w, unnest(json_keys(w.node)) AS t(k)
),
bad_docs AS (
  SELECT doc_id FROM items
  WHERE (starts_with(key, '+access_level')
         AND (json_type(v) <> 'VARCHAR' OR (v ->> '$') NOT IN ('read', 'write', 'read_write', 'all')))
     OR (NOT starts_with(key, '+access_level') AND json_type(v) NOT IN ('OBJECT', 'NULL'))
  UNION SELECT doc_id FROM doc_idents WHERE json_type(tree) NOT IN ('OBJECT', 'NULL')
  UNION SELECT doc_id FROM parsed WHERE j IS NULL OR json_type(j, '$.databases') IS DISTINCT FROM 'OBJECT'
),
doc_rules AS (
  SELECT doc_id, database_name, identity_type, identity_name, path AS rule_path,
         v ->> '$' AS access_level
  FROM items WHERE starts_with(key, '+access_level')
  QUALIFY row_number() OVER (PARTITION BY doc_id, database_name, identity_type, identity_name, path
                             ORDER BY place) = 1
),
flat AS (
  SELECT d.doc_id, d.project_name, d.submitted_at, r.database_name, r.identity_type,
         r.identity_name, r.rule_path, r.access_level
  FROM doc_rules r JOIN adocs d USING (doc_id)
  UNION ALL
  SELECT d.doc_id, d.project_name, d.submitted_at, i.database_name, i.identity_type,
         i.identity_name, NULL, NULL
  FROM (SELECT DISTINCT doc_id, database_name, identity_type, identity_name FROM doc_idents) i
  JOIN adocs d USING (doc_id)
  WHERE NOT EXISTS (SELECT 1 FROM doc_rules r
                    WHERE r.doc_id = i.doc_id AND r.database_name = i.database_name
                      AND r.identity_type = i.identity_type AND r.identity_name = i.identity_name)
),
valid_flat AS (SELECT * FROM flat WHERE doc_id NOT IN (SELECT doc_id FROM bad_docs)),
applied AS (
  SELECT doc_id, project_name, submitted_at, lag(doc_id) OVER (PARTITION BY project_name ORDER BY submitted_at, doc_id) AS previous
  FROM adocs d
  WHERE project_name IN (SELECT project_name FROM manifest_nodes) AND doc_id NOT IN (SELECT doc_id FROM bad_docs)
    AND NOT EXISTS (SELECT 1 FROM valid_flat r JOIN nodes n ON n.project_name = r.project_name AND n.database_name = r.database_name
                    WHERE r.doc_id = d.doc_id AND NOT EXISTS (
                      SELECT 1 FROM idents i WHERE i.identity_type = r.identity_type AND i.identity_name = r.identity_name))
),
resolved AS (
  SELECT r.doc_id, n.database_name, n.schema_name, n.model_name, r.identity_type, r.identity_name,
         arg_max(r.access_level, length(r.rule_path) - length(replace(r.rule_path, '/', ''))) AS access_level
  FROM node_paths n
  JOIN valid_flat r ON n.project_name = r.project_name AND n.database_name = r.database_name
   AND starts_with(n.match_path, r.rule_path)
  JOIN objects o ON o.database_name = n.database_name AND o.schema_name = n.schema_name AND o.model_name = n.model_name
   AND o.object_kind = CASE WHEN lower(n.materialization) = 'view' THEN 'view' ELSE 'table' END
  JOIN idents i ON i.identity_type = r.identity_type AND i.identity_name = r.identity_name
  WHERE r.doc_id IN (SELECT doc_id FROM applied)
  GROUP BY ALL
),
statements AS (
  SELECT DISTINCT doc_id, database_name, 'grant' AS phase, 'GRANT ' || p || ' ON ' || schema_name || '.' || model_name || ' TO ' || CASE identity_type WHEN 'role' THEN 'ROLE "' || identity_name || '"' WHEN 'group' THEN 'GROUP "' || identity_name || '"' WHEN 'public' THEN 'PUBLIC' ELSE '"' || identity_name || '"' END || ';' AS statement
  FROM resolved, unnest(CASE access_level WHEN 'read' THEN ['SELECT'] WHEN 'write' THEN ['INSERT', 'UPDATE']
            WHEN 'read_write' THEN ['SELECT', 'INSERT', 'UPDATE'] ELSE ['ALL'] END) AS t(p)
  UNION
  SELECT doc_id, database_name, 'grant', 'GRANT USAGE ON SCHEMA ' || schema_name || ' TO ' || CASE identity_type WHEN 'role' THEN 'ROLE "' || identity_name || '"' WHEN 'group' THEN 'GROUP "' || identity_name || '"' WHEN 'public' THEN 'PUBLIC' ELSE '"' || identity_name || '"' END || ';'
  FROM resolved
  UNION
  SELECT doc_id, database_name, 'revoke', 'REVOKE ' || p || ' ON ' || schema_name || '.' || model_name || ' FROM ' || CASE identity_type WHEN 'role' THEN 'ROLE "' || identity_name || '"' WHEN 'group' THEN 'GROUP "' || identity_name || '"' WHEN 'public' THEN 'PUBLIC' ELSE '"' || identity_name || '"' END || ';'
  FROM resolved, unnest(CASE access_level WHEN 'read' THEN ['SELECT'] WHEN 'write' THEN ['INSERT', 'UPDATE']
            WHEN 'read_write' THEN ['SELECT', 'INSERT', 'UPDATE'] ELSE ['ALL'] END) AS t(p)
)
SELECT a.doc_id, a.project_name, a.submitted_at, s.database_name, s.phase, s.statement
FROM applied a JOIN statements s ON s.doc_id = CASE s.phase WHEN 'grant' THEN a.doc_id ELSE a.previous END
WHERE NOT EXISTS (SELECT 1 FROM statements o
                  WHERE o.doc_id = CASE s.phase WHEN 'grant' THEN a.previous ELSE a.doc_id END
                    AND o.database_name = s.database_name AND o.phase = s.phase AND o.statement = s.statement)
