-- Governable nodes of each project, paths normalised.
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

SELECT project_name, database_name, schema_name, model_name, model_type, materialization, path
FROM nodes
