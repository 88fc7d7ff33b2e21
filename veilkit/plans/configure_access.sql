-- Revokes then grants for projects that pass validation.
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
current_valid AS (
  SELECT doc_id FROM (
    SELECT doc_id, row_number() OVER (PARTITION BY project_name
                                      ORDER BY submitted_at DESC, doc_id DESC) AS rn
    FROM (SELECT DISTINCT doc_id, project_name, submitted_at FROM valid_flat))
  WHERE rn = 1
),
rules AS (SELECT * FROM valid_flat WHERE doc_id IN (SELECT doc_id FROM current_valid)),
resolved AS (
  SELECT project_name, database_name, schema_name, model_name, materialization, identity_type,
         identity_name, access_level, rule_path
  FROM (
    SELECT n.project_name, n.database_name, n.schema_name, n.model_name, n.materialization,
           r.identity_type, r.identity_name, r.access_level, r.rule_path,
           row_number() OVER (
             PARTITION BY n.project_name, n.database_name, n.schema_name, n.model_name,
                          r.identity_type, r.identity_name
             ORDER BY length(r.rp) - length(replace(r.rp, '/', '')) DESC) AS rn
    FROM node_paths n
    JOIN (SELECT *, CASE WHEN ends_with(rule_path, '/') THEN rule_path ELSE rule_path || '/' END AS rp
          FROM rules WHERE rule_path IS NOT NULL) r
      ON n.project_name = r.project_name AND n.database_name = r.database_name
     AND starts_with(n.match_path, r.rp))
  WHERE rn = 1
),
conf_idents AS (
  SELECT DISTINCT project_name, database_name, identity_type, identity_name FROM rules
),
matrix AS (
  SELECT n.project_name, n.database_name, n.schema_name, n.model_name, n.materialization,
         c.identity_type, c.identity_name, r.access_level
  FROM nodes n
  JOIN conf_idents c ON n.project_name = c.project_name AND n.database_name = c.database_name
  LEFT JOIN resolved r
    ON r.project_name = n.project_name AND r.database_name = n.database_name
   AND r.schema_name = n.schema_name AND r.model_name = n.model_name
   AND r.identity_type = c.identity_type AND r.identity_name = c.identity_name
),
matrix_stmts AS (
  SELECT *,
         CASE WHEN access_level IS NULL THEN []::VARCHAR[] ELSE list_sort(
           ['GRANT USAGE ON SCHEMA ' || schema_name || ' TO ' || CASE identity_type WHEN 'role' THEN 'ROLE "' || identity_name || '"'
            WHEN 'group' THEN 'GROUP "' || identity_name || '"'
            ELSE '"' || identity_name || '"' END || ';']
           || list_transform(CASE access_level WHEN 'read' THEN ['SELECT'] WHEN 'write' THEN ['INSERT', 'UPDATE']
            WHEN 'read_write' THEN ['SELECT', 'INSERT', 'UPDATE'] WHEN 'all' THEN ['ALL']
            ELSE []::VARCHAR[] END, lambda p: 'GRANT ' || p || ' ON ' || schema_name || '.'
                             || model_name || ' TO ' || CASE identity_type WHEN 'role' THEN 'ROLE "' || identity_name || '"'
            WHEN 'group' THEN 'GROUP "' || identity_name || '"'
            ELSE '"' || identity_name || '"' END || ';')) END AS grants,
         list_sort(list_transform(CASE access_level WHEN 'read' THEN ['SELECT'] WHEN 'write' THEN ['INSERT', 'UPDATE']
            WHEN 'read_write' THEN ['SELECT', 'INSERT', 'UPDATE'] WHEN 'all' THEN ['ALL']
            ELSE []::VARCHAR[] END, lambda p: 'REVOKE ' || p || ' ON ' || schema_name || '.'
                             || model_name || ' FROM ' || CASE identity_type WHEN 'role' THEN 'ROLE "' || identity_name || '"'
            WHEN 'group' THEN 'GROUP "' || identity_name || '"'
            ELSE '"' || identity_name || '"' END || ';')) AS revokes
  FROM matrix
),
live AS (
  SELECT m.* FROM matrix_stmts m
  WHERE EXISTS (SELECT 1 FROM objects o
                WHERE o.database_name = m.database_name AND o.schema_name = m.schema_name
                  AND o.model_name = m.model_name
                  AND o.object_kind = CASE WHEN lower(m.materialization) = 'view' THEN 'view' ELSE 'table' END)
    AND EXISTS (SELECT 1 FROM idents i WHERE i.identity_type = m.identity_type
                                        AND i.identity_name = m.identity_name)
),
new_privs AS (
  SELECT DISTINCT project_name, database_name, 'grant' AS kind, unnest(grants) AS statement FROM live
  UNION
  SELECT DISTINCT project_name, database_name, 'revoke' AS kind, unnest(revokes) AS statement FROM live
),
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
),
latest_doc AS (
  SELECT project_name, doc_id FROM (
    SELECT project_name, doc_id, row_number() OVER (PARTITION BY project_name
                                                    ORDER BY submitted_at DESC, doc_id DESC) rn
    FROM adocs) WHERE rn = 1
),
access_withheld AS (
  SELECT project_name FROM latest_doc WHERE doc_id IN (SELECT doc_id FROM bad_docs)
  UNION
  SELECT r.project_name FROM rules r
  WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.project_name = r.project_name
                  AND n.database_name = r.database_name)
    AND NOT EXISTS (SELECT 1 FROM db_identities i WHERE i.identity_type = r.identity_type
                      AND i.identity_name = r.identity_name)
),
access_plan AS (
  SELECT project_name, database_name, 'revoke' AS phase, statement FROM (
    SELECT project_name, database_name, statement FROM prev_privs WHERE kind = 'revoke'
    EXCEPT
    SELECT project_name, database_name, statement FROM new_privs WHERE kind = 'revoke')
  UNION ALL
  SELECT project_name, database_name, 'grant', statement FROM (
    SELECT project_name, database_name, statement FROM new_privs WHERE kind = 'grant'
    EXCEPT
    SELECT project_name, database_name, statement FROM prev_privs WHERE kind = 'grant')
)

SELECT * FROM access_plan WHERE project_name NOT IN (SELECT project_name FROM access_withheld)
  AND project_name IN (SELECT project_name FROM manifest_nodes)
