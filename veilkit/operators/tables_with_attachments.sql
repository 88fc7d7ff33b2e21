-- Whether any policy is attached per object.
WITH twa AS (
  SELECT o.table_catalog AS database_name, o.table_schema AS schema_name, o.table_name,
         EXISTS (SELECT 1 FROM attached_masks a WHERE a.database_name = o.table_catalog
                   AND a.schema_name = o.table_schema AND a.table_name = o.table_name) AS has_attachments
  FROM db_objects o
)
SELECT * FROM twa
