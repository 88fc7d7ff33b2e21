-- Whether a build calls for re-masking.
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
)
SELECT * FROM remask
