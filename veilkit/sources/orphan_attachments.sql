-- Attachments on tables no project governs.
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

SELECT database_name, schema_name, table_name,
       json_extract_string(input_columns, '$[0]') AS column_name,
       grantee, grantee_type, policy_name, count(*) AS rows
FROM attached_masks a
WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.database_name = a.database_name
                    AND n.schema_name = a.schema_name AND n.model_name = a.table_name)
GROUP BY ALL
