-- Attachments the post-build step makes on each rebuilt table.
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
twa AS (
  SELECT o.table_catalog AS database_name, o.table_schema AS schema_name, o.table_name,
         EXISTS (SELECT 1 FROM attached_masks a WHERE a.database_name = o.table_catalog
                   AND a.schema_name = o.table_schema AND a.table_name = o.table_name) AS has_attachments
  FROM db_objects o
),
remask AS (
  SELECT b.run_row_id, b.project_name, b.unique_id, b.materialized, b.full_refresh,
         CASE WHEN b.materialized = 'ephemeral' THEN false
              WHEN b.materialized IN ('table', 'view') THEN true
              WHEN b.materialized LIKE '%incremental%' OR b.materialized = 'seed' THEN b.full_refresh
              WHEN b.materialized = 'snapshot' THEN NOT coalesce((
                SELECT bool_or(w.has_attachments) FROM nodes n JOIN twa w
                  ON w.database_name = n.database_name AND w.schema_name = n.schema_name
                 AND w.table_name = n.model_name
                WHERE n.project_name = b.project_name AND n.unique_id = b.unique_id), false)
              ELSE false END AS remask
  FROM build_runs b WHERE b.status = 'success'
),
typed AS (
  SELECT table_catalog AS database_name, table_schema AS schema_name, table_name AS model_name,
         column_name, data_type, CASE trim(split_part(lower(data_type), '(', 1))
  WHEN 'varchar' THEN 'varchar' WHEN 'character varying' THEN 'varchar'
  WHEN 'nvarchar' THEN 'varchar' WHEN 'text' THEN 'varchar'
  WHEN 'char' THEN 'char' WHEN 'character' THEN 'char' WHEN 'nchar' THEN 'char' WHEN 'bpchar' THEN 'char'
  WHEN 'smallint' THEN 'smallint' WHEN 'int2' THEN 'smallint'
  WHEN 'integer' THEN 'int' WHEN 'int' THEN 'int' WHEN 'int4' THEN 'int'
  WHEN 'bigint' THEN 'bigint' WHEN 'int8' THEN 'bigint'
  WHEN 'decimal' THEN 'decimal' WHEN 'numeric' THEN 'decimal'
  WHEN 'real' THEN 'real' WHEN 'float4' THEN 'real'
  WHEN 'double precision' THEN 'double_precision' WHEN 'float8' THEN 'double_precision'
  WHEN 'float' THEN 'double_precision'
  WHEN 'date' THEN 'date'
  WHEN 'timestamp' THEN 'timestamp' WHEN 'timestamp without time zone' THEN 'timestamp'
  WHEN 'timestamptz' THEN 'timestamptz' WHEN 'timestamp with time zone' THEN 'timestamptz'
  WHEN 'time' THEN 'time' WHEN 'time without time zone' THEN 'time'
  WHEN 'timetz' THEN 'timetz' WHEN 'time with time zone' THEN 'timetz'
  WHEN 'boolean' THEN 'boolean' WHEN 'bool' THEN 'boolean'
  WHEN 'super' THEN 'super' END AS family
  FROM db_columns
)

, rules AS (
  SELECT r.run_row_id, n.project_name, n.database_name, n.schema_name, n.model_name, e.rule
  FROM remask r
  JOIN nodes n ON n.project_name = r.project_name AND n.model_type = split_part(r.unique_id, '.', 1)
              AND n.model_name = split_part(r.unique_id, '.', 3)
  JOIN config_rows c ON c.project_name = n.project_name AND c.database_name IS NOT DISTINCT FROM n.database_name
              AND c.schema_name IS NOT DISTINCT FROM n.schema_name AND c.model_name = n.model_name
  CROSS JOIN unnest(c.masking_config) AS e(rule)
  WHERE r.remask
),
cols AS (
  SELECT r.*, t.family FROM rules r JOIN typed t
    ON t.database_name = r.database_name AND t.schema_name = r.schema_name
   AND t.model_name = r.model_name AND t.column_name = r.rule.column_name
  WHERE t.family IS NOT NULL
)
SELECT DISTINCT run_row_id, project_name, schema_name, model_name, rule.column_name AS column_name,
       'public' AS grantee, 'public' AS grantee_type, project_name || '_mask_' || family AS policy_name,
       0 AS priority
FROM cols
UNION
SELECT DISTINCT c.run_row_id, c.project_name, c.schema_name, c.model_name, c.rule.column_name, u, 'user',
       c.project_name || '_unmask_' || c.family, 10
FROM cols c, unnest(c.rule.users_with_access) AS t(u)
WHERE EXISTS (SELECT 1 FROM db_identities i WHERE i.identity_type = 'user' AND i.identity_name = u)
UNION
SELECT DISTINCT c.run_row_id, c.project_name, c.schema_name, c.model_name, c.rule.column_name, r, 'role',
       c.project_name || '_unmask_' || c.family, 10
FROM cols c, unnest(c.rule.roles_with_access) AS t(r)
WHERE EXISTS (SELECT 1 FROM db_identities i WHERE i.identity_type = 'role' AND i.identity_name = r)
