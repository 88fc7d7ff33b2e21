-- Existing warehouse objects with their kind.
SELECT table_catalog AS database_name, table_schema AS schema_name, table_name AS model_name,
       CASE WHEN lower(table_type) = 'base table' THEN 'table' ELSE 'view' END AS object_kind
FROM db_objects
