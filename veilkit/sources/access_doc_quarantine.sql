-- Invalid access documents with their reasons.
WITH adocs AS (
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
problems AS (
  SELECT doc_id, 'body is not valid JSON' AS reason FROM parsed WHERE j IS NULL
  UNION
  SELECT doc_id, 'no databases object' FROM parsed
  WHERE json_type(j, '$.databases') IS DISTINCT FROM 'OBJECT'
  UNION
  SELECT doc_id, 'database ''' || database_name || ''' is not an object' FROM dbs
  WHERE json_type(dbv) <> 'OBJECT'
  UNION
  SELECT doc_id, 'section ''' || section || ''' is not an object' FROM secs
  WHERE json_type(sv) NOT IN ('OBJECT', 'NULL')
  UNION
  SELECT doc_id, 'identity ''' || identity_name || ''' is not an object' FROM doc_idents
  WHERE json_type(tree) NOT IN ('OBJECT', 'NULL')
  UNION
  SELECT doc_id,
         CASE WHEN starts_with(key, '+access_level') THEN 'unknown access level at ' || path
              ELSE 'folder key ''' || key || ''' at ' || path || ' holds a '
                   || CASE WHEN json_type(v) = 'ARRAY' THEN 'list' WHEN json_type(v) = 'VARCHAR' THEN 'string'
                           WHEN json_type(v) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END END
  FROM items
  WHERE (starts_with(key, '+access_level')
         AND (json_type(v) <> 'VARCHAR' OR (v ->> '$') NOT IN ('read', 'write', 'read_write', 'all')))
     OR (NOT starts_with(key, '+access_level') AND json_type(v) NOT IN ('OBJECT', 'NULL'))
),
quarantine AS (
  SELECT d.doc_id, d.project_name, d.submitted_at,
         string_agg(DISTINCT p.reason, '; ' ORDER BY p.reason) AS reason
  FROM problems p JOIN adocs d USING (doc_id)
  GROUP BY ALL
)
SELECT * FROM quarantine
