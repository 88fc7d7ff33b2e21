-- Concrete policy and priority per attachment to make.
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
),
bound AS (
  SELECT a.*, CASE WHEN a.grantee_type = 'public' THEN a.project_name || '_mask_' || t.family
                   ELSE a.project_name || '_unmask_' || t.family END AS policy_name,
         CASE WHEN a.grantee_type = 'public' THEN 0 ELSE 10 END AS priority
  FROM to_attach a JOIN typed t
    ON a.database_name = t.database_name AND a.schema_name = t.schema_name
   AND a.model_name = t.model_name AND a.column_name = t.column_name
  WHERE t.family IS NOT NULL
)
SELECT * FROM bound
