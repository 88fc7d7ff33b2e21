-- Allow or deny each distinct request from published grants and memberships.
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
log_once AS (SELECT DISTINCT ON (request_id) * FROM access_log),
req_holders AS (
  SELECT DISTINCT user_name, 'user' AS grantee_type, user_name AS grantee_name FROM log_once
  UNION
  SELECT member_name, parent_type, parent_name FROM closure WHERE member_type = 'user'
),
decisions AS (
  SELECT l.request_id, l.requested_at, l.user_name, l.database_name, l.schema_name, l.table_name,
         upper(l.action) AS action,
         EXISTS (SELECT 1 FROM req_holders h JOIN in_force p
                   ON p.grantee_type = h.grantee_type AND p.grantee_name = h.grantee_name
                 WHERE h.user_name = l.user_name AND p.table_name IS NULL
                   AND p.database_name = l.database_name AND p.schema_name = l.schema_name)
         AND EXISTS (SELECT 1 FROM req_holders h JOIN in_force p
                   ON p.grantee_type = h.grantee_type AND p.grantee_name = h.grantee_name
                 WHERE h.user_name = l.user_name AND p.database_name = l.database_name
                   AND p.schema_name = l.schema_name AND p.table_name = l.table_name
                   AND p.privilege IN (upper(l.action), 'ALL')) AS allowed
  FROM log_once l
)
SELECT * FROM decisions
