-- Reach of each identity's latest published privileges.
WITH latest AS (
  SELECT s.* FROM grant_snapshots s
  JOIN (SELECT project_name, max(created_timestamp) AS ts FROM grant_snapshots GROUP BY project_name) m
    ON s.project_name = m.project_name AND s.created_timestamp = m.ts
)

SELECT identity_type, identity_name, count(DISTINCT project_name) AS projects,
       count(DISTINCT (database_name, schema_name, model_name)) FILTER (WHERE has_table) AS tables,
       count(DISTINCT (database_name, schema_name, model_name)) FILTER (WHERE has_write) AS write_tables,
       count(DISTINCT (database_name, schema_name, model_name)) FILTER (WHERE has_all) AS all_tables
FROM (
  SELECT *, len(list_filter(privs, lambda p: p <> 'USAGE' AND p <> '')) > 0 AS has_table,
         len(list_filter(privs, lambda p: p IN ('INSERT', 'UPDATE', 'ALL'))) > 0 AS has_write,
         list_contains(privs, 'ALL') AS has_all
  FROM (SELECT *, list_transform(grants, lambda g: regexp_extract(replace(g, '\"', '"'),
                  '^GRANT (\S+) ON ', 1)) AS privs
        FROM latest WHERE len(grants) > 0))
GROUP BY ALL
