-- Users who see configured columns in clear without being listed for them.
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
latest AS (
  SELECT s.* FROM grant_snapshots s
  JOIN (SELECT project_name, max(created_timestamp) AS ts FROM grant_snapshots GROUP BY project_name) m
    ON s.project_name = m.project_name AND s.created_timestamp = m.ts
),
in_force AS (
  SELECT DISTINCT database_name,
         CASE WHEN m[2] <> '' THEN m[3] ELSE regexp_extract(m[3], '^([^.]*)\.(.*)$', 1) END AS schema_name,
         CASE WHEN m[2] <> '' THEN NULL ELSE regexp_extract(m[3], '^([^.]*)\.(.*)$', 2) END AS table_name,
         m[1] AS privilege,
         CASE m[4] WHEN 'ROLE' THEN 'role' WHEN 'GROUP' THEN 'group' ELSE 'user' END AS grantee_type,
         m[5] AS grantee_name
  FROM (SELECT database_name,
               regexp_extract(replace(g, '\"', '"'),
                 '^GRANT (\S+) ON (SCHEMA )?(\S+) TO (?:(ROLE|GROUP) )?"(.*)";$',
                 ['p', 's', 't', 'k', 'n']) AS mm
        FROM latest, unnest(grants) AS t(g)) x,
       LATERAL (SELECT [mm.p, mm.s, mm.t, mm.k, mm.n] AS m)
  WHERE mm.p <> ''
),
closure AS (
  WITH RECURSIVE walk(member_name, member_type, parent_name, parent_type, depth, seen) AS (
    SELECT DISTINCT member_name, member_type, parent_name, parent_type, 1,
           [parent_type || ':' || parent_name]
    FROM role_members
    UNION ALL
    SELECT w.member_name, w.member_type, e.parent_name, e.parent_type, w.depth + 1,
           list_append(w.seen, e.parent_type || ':' || e.parent_name)
    FROM walk w
    JOIN (SELECT DISTINCT * FROM role_members) e
      ON w.parent_type = 'role' AND e.member_type = 'role' AND e.member_name = w.parent_name
    WHERE NOT list_contains(w.seen, e.parent_type || ':' || e.parent_name)
  )
  SELECT member_name, member_type, parent_name, parent_type, min(depth)::INT AS depth
  FROM walk GROUP BY ALL
),
users AS (SELECT DISTINCT identity_name AS user_name FROM db_identities WHERE identity_type = 'user'),
holders AS (
  SELECT user_name, 'user' AS grantee_type, user_name AS grantee_name, true AS direct FROM users
  UNION ALL
  SELECT c.member_name, c.parent_type, c.parent_name, false
  FROM closure c JOIN users u ON c.member_type = 'user' AND c.member_name = u.user_name
),
per_priv AS (
  SELECT h.user_name, p.database_name, p.schema_name, p.table_name, p.privilege, bool_or(h.direct) AS direct
  FROM holders h JOIN in_force p
    ON p.grantee_type = h.grantee_type AND p.grantee_name = h.grantee_name
  WHERE p.table_name IS NOT NULL
  GROUP BY ALL
),
eup AS (
  SELECT user_name, database_name, schema_name, table_name,
         list_sort(list(privilege)) AS privileges, bool_or(NOT direct) AS via_roles
  FROM per_priv GROUP BY ALL
),
att AS (
  SELECT database_name, schema_name, table_name, json_extract_string(input_columns, '$[0]') AS column_name,
         grantee, grantee_type, policy_name, priority FROM attached_masks
),
readers AS (
  SELECT DISTINCT user_name, database_name, schema_name, table_name FROM eup
  WHERE list_contains(privileges, 'SELECT') OR list_contains(privileges, 'ALL')
),
held AS (
  SELECT DISTINCT member_name AS user_name, parent_name AS role FROM closure WHERE member_type = 'user' AND parent_type = 'role'
),
unlisted AS (
  SELECT DISTINCT m.project_name, m.database_name, m.schema_name, m.model_name AS table_name, m.column_name, r.user_name
  FROM mcols m JOIN readers r ON r.database_name = m.database_name AND r.schema_name = m.schema_name AND r.table_name = m.model_name
  EXCEPT
  SELECT m.project_name, m.database_name, m.schema_name, m.model_name, m.column_name, u
  FROM mcols m, unnest(users_with_access) AS t(u)
  EXCEPT
  SELECT m.project_name, m.database_name, m.schema_name, m.model_name, m.column_name, h.user_name
  FROM mcols m, unnest(roles_with_access) AS t(r) JOIN held h ON h.role = r
),
judged AS (
  SELECT u.*, arg_max(a.grantee_type = 'public', a.priority * 2 + (a.grantee_type <> 'public')::INT) AS masked
  FROM unlisted u
  LEFT JOIN att a ON a.database_name = u.database_name AND a.schema_name = u.schema_name AND a.table_name = u.table_name
   AND a.column_name = u.column_name
   AND (a.grantee_type = 'public' OR (a.grantee_type = 'user' AND a.grantee = u.user_name)
        OR (a.grantee_type = 'role' AND EXISTS (SELECT 1 FROM held h WHERE h.user_name = u.user_name AND h.role = a.grantee)))
  GROUP BY ALL
)
SELECT project_name, database_name, schema_name, table_name, column_name, user_name,
       CASE WHEN masked IS NULL THEN 'not_masked' ELSE 'unmasked' END AS reason
FROM judged WHERE masked IS NOT TRUE
