-- Transitive memberships with shortest depth (simple paths).
WITH closure AS (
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
)
SELECT * FROM closure
