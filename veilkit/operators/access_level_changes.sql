-- Published access level against the newly resolved level, where they differ.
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
latest AS (
  SELECT s.* FROM grant_snapshots s
  JOIN (SELECT project_name, max(created_timestamp) AS ts FROM grant_snapshots GROUP BY project_name) m
    ON s.project_name = m.project_name AND s.created_timestamp = m.ts
)

, prev AS (
  SELECT DISTINCT project_name, database_name, schema_name, model_name, identity_type, identity_name,
         CASE ps WHEN 'SELECT' THEN 'read' WHEN 'INSERT,UPDATE' THEN 'write'
                 WHEN 'INSERT,SELECT,UPDATE' THEN 'read_write' WHEN 'ALL' THEN 'all' ELSE ps END
           AS previous_level
  FROM (SELECT *, array_to_string(list_sort(list_distinct(list_filter(
                    list_transform(grants, lambda g: regexp_extract(replace(g, '\"', '"'), '^GRANT (\S+) ON ', 1)),
                    lambda p: p <> 'USAGE' AND p <> ''))), ',') AS ps
        FROM latest)
  WHERE ps <> ''
),
both_sides AS (
  SELECT coalesce(p.project_name, r.project_name) AS project_name,
         coalesce(p.database_name, r.database_name) AS database_name,
         coalesce(p.schema_name, r.schema_name) AS schema_name,
         coalesce(p.model_name, r.model_name) AS model_name,
         coalesce(p.identity_type, r.identity_type) AS identity_type,
         coalesce(p.identity_name, r.identity_name) AS identity_name,
         p.previous_level, r.access_level AS new_level
  FROM prev p FULL JOIN resolved r
    ON p.project_name = r.project_name AND p.database_name = r.database_name
   AND p.schema_name = r.schema_name AND p.model_name = r.model_name
   AND p.identity_type = r.identity_type AND p.identity_name = r.identity_name
)
SELECT *, CASE WHEN previous_level IS NULL THEN 'granted' WHEN new_level IS NULL THEN 'revoked'
               WHEN (CASE new_level WHEN 'read' THEN 1 WHEN 'write' THEN 1 WHEN 'read_write' THEN 2 WHEN 'all' THEN 3 END)
                  > (CASE previous_level WHEN 'read' THEN 1 WHEN 'write' THEN 1 WHEN 'read_write' THEN 2 WHEN 'all' THEN 3 END)
                 THEN 'raised'
               WHEN (CASE new_level WHEN 'read' THEN 1 WHEN 'write' THEN 1 WHEN 'read_write' THEN 2 WHEN 'all' THEN 3 END)
                  < (CASE previous_level WHEN 'read' THEN 1 WHEN 'write' THEN 1 WHEN 'read_write' THEN 2 WHEN 'all' THEN 3 END)
                 THEN 'lowered'
               ELSE 'changed' END AS change
FROM both_sides WHERE previous_level IS DISTINCT FROM new_level
