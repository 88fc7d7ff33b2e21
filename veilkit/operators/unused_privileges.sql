-- Held table privileges never exercised in the access log.
WITH latest AS (
  SELECT s.* FROM grant_snapshots s
  JOIN (SELECT project_name, max(created_timestamp) AS ts FROM grant_snapshots GROUP BY project_name) m
    ON s.project_name = m.project_name AND s.created_timestamp = m.ts
),
in_force AS (
  SELECT DISTINCT database_name,
         CASE WHEN m[2] <> '' THEN m[3] ELSE regexp_extract(m[3], '^([^.]*)\.(.*)$', 1) END AS schema_name,
         CASE WHEN m[2] <> '' THEN NULL ELSE regexp_extract(m[3], '^([^.]*)\.(.*)$', 2) END AS table_name,
         m[1] AS privilege,
         CASE m[4] WHEN 'ROLE' THEN 'role' WHEN 'GROUP' THEN 'group' ELSE 'user' END AS grantee_type,
         m[5] AS grantee_name
  FROM (SELECT database_name,
               regexp_extract(replace(g, '\"', '"'),
                 '^GRANT (\S+) ON (SCHEMA )?(\S+) TO (?:(ROLE|GROUP) )?"(.*)";$',
                 ['p', 's', 't', 'k', 'n']) AS mm
        FROM latest, unnest(grants) AS t(g)) x,
       LATERAL (SELECT [mm.p, mm.s, mm.t, mm.k, mm.n] AS m)
  WHERE mm.p <> ''
),
closure AS (
  WITH RECURSIVE walk(member_name, member_type, parent_name, parent_type, depth, seen) AS (
    SELECT DISTINCT member_name, member_type, parent_name, parent_type, 1,
           [parent_type || ':' || parent_name]
    FROM role_members
    UNION ALL
    SELECT w.member_name, w.member_type, e.parent_name, e.parent_type, w.depth + 1,
           list_append(w.seen, e.parent_type || ':' || e.parent_name)
    FROM walk w
    JOIN (SELECT DISTINCT * FROM role_members) e
      ON w.parent_type = 'role' AND e.member_type = 'role' AND e.member_name = w.parent_name
    WHERE NOT list_contains(w.seen, e.parent_type || ':' || e.parent_name)
  )
  SELECT member_name, member_type, parent_name, parent_type, min(depth)::INT AS depth
  FROM walk GROUP BY ALL
),
users AS (SELECT DISTINCT identity_name AS user_name FROM db_identities WHERE identity_type = 'user'),
holders AS (
  SELECT user_name, 'user' AS grantee_type, user_name AS grantee_name, true AS direct FROM users
  UNION ALL
  SELECT c.member_name, c.parent_type, c.parent_name, false
  FROM closure c JOIN users u ON c.member_type = 'user' AND c.member_name = u.user_name
),
per_priv AS (
  SELECT h.user_name, p.database_name, p.schema_name, p.table_name, p.privilege, bool_or(h.direct) AS direct
  FROM holders h JOIN in_force p
    ON p.grantee_type = h.grantee_type AND p.grantee_name = h.grantee_name
  WHERE p.table_name IS NOT NULL
  GROUP BY ALL
),
eup AS (
  SELECT user_name, database_name, schema_name, table_name,
         list_sort(list(privilege)) AS privileges, bool_or(NOT direct) AS via_roles
  FROM per_priv GROUP BY ALL
)

SELECT e.user_name, e.database_name, e.schema_name, e.table_name, p AS privilege
FROM eup e, unnest(e.privileges) AS t(p)
WHERE NOT EXISTS (SELECT 1 FROM access_log l
                  WHERE l.user_name = e.user_name AND l.database_name = e.database_name
                    AND l.schema_name = e.schema_name AND l.table_name = e.table_name
                    AND (p = 'ALL' OR upper(l.action) = p))
