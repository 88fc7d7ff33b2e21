-- Ordered column rules per governed node.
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
)
SELECT * FROM config_rows
