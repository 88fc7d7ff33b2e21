-- Drift of stored configuration tables against their newest staged twin.
WITH sets AS (
  SELECT table_catalog, table_schema, table_name, list_sort(list(DISTINCT column_name)) AS names
  FROM db_columns GROUP BY ALL
),
staged AS (
  SELECT table_catalog, table_schema,
         regexp_extract(table_name, '^temp_(.+)_(\d+)_(access_management_config|data_masking_config)$', 1)
           || '_' ||
         regexp_extract(table_name, '^temp_(.+)_(\d+)_(access_management_config|data_masking_config)$', 3)
           AS stored_table,
         CAST(regexp_extract(table_name, '^temp_(.+)_(\d+)_(access_management_config|data_masking_config)$', 2)
              AS BIGINT) AS staged_at,
         table_name AS staged_table
  FROM (SELECT DISTINCT table_catalog, table_schema, table_name FROM db_columns)
  WHERE regexp_matches(table_name, '^temp_(.+)_(\d+)_(access_management_config|data_masking_config)$')
),
newest AS (
  SELECT table_catalog, table_schema, stored_table, arg_max(staged_table, staged_at) AS staged_table
  FROM staged GROUP BY ALL
)
SELECT n.table_catalog, n.table_schema, n.stored_table, n.staged_table,
       s.names IS NOT NULL AS stored_exists,
       list_sort(list_filter(coalesce(t.names, []), lambda c: NOT list_contains(coalesce(s.names, []), c)))
         AS added_columns,
       list_sort(list_filter(coalesce(s.names, []), lambda c: NOT list_contains(coalesce(t.names, []), c)))
         AS removed_columns,
       s.names IS NOT NULL AND (
         len(list_filter(coalesce(t.names, []), lambda c: NOT list_contains(coalesce(s.names, []), c))) > 0
         OR len(list_filter(coalesce(s.names, []), lambda c: NOT list_contains(coalesce(t.names, []), c))) > 0)
         AS must_replace
FROM newest n
LEFT JOIN sets s ON s.table_catalog = n.table_catalog AND s.table_schema = n.table_schema
                AND s.table_name = n.stored_table
LEFT JOIN sets t ON t.table_catalog = n.table_catalog AND t.table_schema = n.table_schema
                AND t.table_name = n.staged_table
