-- Attachments whose policy is not the one the column type and grantee call for.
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

SELECT DISTINCT * FROM (
  SELECT c.project_name, c.database_name, c.schema_name, c.model_name, c.column_name, c.grantee,
         c.grantee_type, c.policy_name,
         CASE WHEN t.family IS NULL THEN NULL
              WHEN c.grantee_type = 'public' THEN c.project_name || '_mask_' || t.family
              ELSE c.project_name || '_unmask_' || t.family END AS expected_policy
  FROM (SELECT tt.project_name, a.database_name, a.schema_name, a.table_name AS model_name,
               json_extract_string(a.input_columns, '$[0]') AS column_name, a.grantee, a.grantee_type,
               a.policy_name
        FROM attached_masks a
        JOIN (SELECT DISTINCT project_name, database_name, schema_name, model_name FROM nodes) tt
          ON a.database_name = tt.database_name AND a.schema_name = tt.schema_name
         AND a.table_name = tt.model_name) c
  LEFT JOIN typed t ON t.database_name = c.database_name AND t.schema_name = c.schema_name
   AND t.model_name = c.model_name AND t.column_name = c.column_name)
WHERE expected_policy IS NULL OR policy_name <> expected_policy
