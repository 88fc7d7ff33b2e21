-- Projects the configure run withholds, with every failing half and reason.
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
),
mdocs AS (
  SELECT DISTINCT ON (doc_id) doc_id, project_name, submitted_at, body FROM masking_docs
),
entries AS (
  SELECT d.doc_id, d.project_name, d.submitted_at, r.i::INT AS entry_order,
         json_keys(json_extract(d.body, '$.configuration[' || r.i || ']'))[1] AS model_name,
         json_extract(d.body, '$.configuration[' || r.i || ']') AS entry
  FROM mdocs d, range(0, coalesce(json_array_length(d.body, '$.configuration'), 0)::BIGINT) AS r(i)
),
entry_specs AS (
  SELECT *, json_extract(entry, '$."' || model_name || '"') AS spec FROM entries
),
entry_columns AS (
  SELECT e.doc_id, e.project_name, e.submitted_at, e.entry_order, e.model_name,
         c.i::INT AS column_order,
         json_keys(json_extract(e.spec, '$.columns[' || c.i || ']'))[1] AS column_name,
         json_extract(e.spec, '$.columns[' || c.i || ']') AS col
  FROM entry_specs e, range(0, coalesce(json_array_length(e.spec, '$.columns'), 0)::BIGINT) AS c(i)
),
mflat AS (
  SELECT doc_id, project_name, submitted_at, entry_order, model_name, column_order, column_name,
         coalesce(json_extract_string(json_extract(col, '$."' || column_name || '"'), '$.users_with_access[*]'), []::VARCHAR[]) AS users_with_access,
         coalesce(json_extract_string(json_extract(col, '$."' || column_name || '"'), '$.roles_with_access[*]'), []::VARCHAR[]) AS roles_with_access
  FROM entry_columns
  UNION ALL
  SELECT doc_id, project_name, submitted_at, entry_order, model_name, NULL, NULL, NULL, NULL
  FROM entry_specs e
  WHERE coalesce(json_array_length(e.spec, '$.columns'), 0) = 0
),
mcur AS (
  SELECT doc_id FROM (
    SELECT doc_id, row_number() OVER (PARTITION BY project_name ORDER BY submitted_at DESC, doc_id DESC) rn
    FROM mdocs) WHERE rn = 1
),
first_entry AS (
  SELECT project_name, model_name, min(entry_order) AS entry_order
  FROM mflat WHERE doc_id IN (SELECT doc_id FROM mcur) GROUP BY ALL
),
config_rows AS (
  SELECT n.project_name, n.database_name, n.schema_name, n.model_name, n.materialization,
         coalesce((SELECT list({'column_name': f.column_name, 'users_with_access': f.users_with_access,
                                'roles_with_access': f.roles_with_access} ORDER BY f.column_order)
                   FILTER (WHERE f.column_order IS NOT NULL)
                   FROM mflat f JOIN first_entry e
                     ON f.project_name = e.project_name AND f.model_name = e.model_name
                    AND f.entry_order = e.entry_order
                   WHERE f.doc_id IN (SELECT doc_id FROM mcur)
                     AND f.project_name = n.project_name AND f.model_name = n.model_name), []) AS masking_config
  FROM nodes n
),
mcols AS (
  SELECT c.project_name, c.database_name, c.schema_name, c.model_name, (i - 1)::INT AS column_order,
         c.masking_config[i].column_name AS column_name,
         c.masking_config[i].users_with_access AS users_with_access,
         c.masking_config[i].roles_with_access AS roles_with_access
  FROM config_rows c, range(1, len(c.masking_config) + 1) AS t(i)
  WHERE EXISTS (SELECT 1 FROM objects o WHERE o.database_name = c.database_name
                  AND o.schema_name = c.schema_name AND o.model_name = c.model_name
                  AND o.object_kind = CASE WHEN lower(c.materialization) = 'view' THEN 'view' ELSE 'table' END)
),
desired AS (
  SELECT DISTINCT project_name, database_name, schema_name, model_name, column_name, u AS grantee, 'user' AS grantee_type
  FROM mcols, unnest(users_with_access) AS t(u)
  UNION
  SELECT DISTINCT project_name, database_name, schema_name, model_name, column_name, r, 'role'
  FROM mcols, unnest(roles_with_access) AS t(r)
  UNION
  SELECT DISTINCT project_name, database_name, schema_name, model_name, column_name, 'public', 'public'
  FROM mcols
),
cur AS (
  SELECT t.project_name, a.database_name, a.schema_name, a.table_name AS model_name,
         json_extract_string(a.input_columns, '$[0]') AS column_name, a.grantee, a.grantee_type,
         a.policy_name, a.priority
  FROM attached_masks a
  JOIN (SELECT DISTINCT project_name, database_name, schema_name, model_name FROM nodes) t
    ON a.database_name = t.database_name AND a.schema_name = t.schema_name AND a.table_name = t.model_name
),
to_attach AS (
  SELECT d.* FROM desired d
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.project_name = d.project_name
     AND c.database_name = d.database_name AND c.schema_name = d.schema_name
     AND c.model_name = d.model_name AND c.column_name = d.column_name
     AND c.grantee = d.grantee AND c.grantee_type = d.grantee_type)
),
to_detach AS (
  SELECT DISTINCT c.project_name, c.database_name, c.schema_name, c.model_name, c.column_name,
         c.grantee, c.grantee_type, c.policy_name
  FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM desired d WHERE c.project_name = d.project_name
     AND c.database_name = d.database_name AND c.schema_name = d.schema_name
     AND c.model_name = d.model_name AND c.column_name = d.column_name
     AND c.grantee = d.grantee AND c.grantee_type = d.grantee_type)
),
latest_any AS (
  SELECT project_name, doc_id FROM (
    SELECT project_name, doc_id, row_number() OVER (PARTITION BY project_name
                                                    ORDER BY submitted_at DESC, doc_id DESC) rn
    FROM adocs) WHERE rn = 1
),
latest_rules AS (SELECT * FROM valid_flat WHERE doc_id IN (SELECT doc_id FROM latest_any)),
withheld AS (
  SELECT l.project_name, 'access' AS half, 'invalid current access document: ' || q.reason AS reason
  FROM latest_any l JOIN quarantine q USING (doc_id)
  UNION
  SELECT r.project_name, 'access',
         'unknown ' || r.identity_type || ' ''' || r.identity_name || ''' in database ' || r.database_name
  FROM latest_rules r
  WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.project_name = r.project_name
                  AND n.database_name = r.database_name)
    AND NOT EXISTS (SELECT 1 FROM db_identities i WHERE i.identity_type = r.identity_type
                      AND i.identity_name = r.identity_name)
  UNION
  SELECT a.project_name, 'masking',
         'unknown masking grantee ' || a.grantee_type || ' ''' || a.grantee || ''''
  FROM to_attach a
  WHERE a.grantee_type IN ('user', 'role')
    AND NOT EXISTS (SELECT 1 FROM db_identities i WHERE i.identity_type = a.grantee_type
                      AND i.identity_name = a.grantee)
)
SELECT project_name, half, reason FROM withheld
