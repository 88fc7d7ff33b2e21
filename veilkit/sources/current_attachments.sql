-- Attachments on each project's governed tables.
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
)

SELECT t.project_name, a.database_name, a.schema_name, a.table_name AS model_name,
       json_extract_string(a.input_columns, '$[0]') AS column_name,
       a.grantee, a.grantee_type, a.policy_name, a.priority
FROM attached_masks a
JOIN (SELECT DISTINCT project_name, database_name, schema_name, model_name FROM nodes) t
  ON a.database_name = t.database_name AND a.schema_name = t.schema_name
 AND a.table_name = t.model_name
