-- Columns that a mask hides from everyone, with those who read them in clear.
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
tables AS (
  SELECT project_name, model_name, min(database_name) AS database_name, min(schema_name) AS schema_name,
         min(CASE WHEN lower(materialization) = 'view' THEN 'view' ELSE 'table' END) AS object_kind
  FROM nodes GROUP BY ALL HAVING count(*) = 1
)
SELECT t.project_name, t.model_name, json_extract_string(a.input_columns, '$[0]') AS column_name,
       coalesce(list_sort(list(DISTINCT a.grantee) FILTER (a.grantee_type = 'user')), []) AS users_with_access,
       coalesce(list_sort(list(DISTINCT a.grantee) FILTER (a.grantee_type = 'role')), []) AS roles_with_access
FROM attached_masks a
JOIN tables t ON a.database_name = t.database_name AND a.schema_name = t.schema_name AND a.table_name = t.model_name
WHERE json_extract_string(a.input_columns, '$[0]') IS NOT NULL
  AND EXISTS (SELECT 1 FROM db_objects o
              WHERE o.table_catalog = t.database_name AND o.table_schema = t.schema_name AND o.table_name = t.model_name
                AND t.object_kind = CASE WHEN lower(o.table_type) = 'base table' THEN 'table' ELSE 'view' END)
GROUP BY ALL
HAVING bool_or(a.grantee_type = 'public')
