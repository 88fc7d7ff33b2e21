-- Winning policy per user and attached column.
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
),
users AS (SELECT DISTINCT identity_name AS user_name FROM db_identities WHERE identity_type = 'user')

, att AS (
  SELECT database_name, schema_name, table_name, json_extract_string(input_columns, '$[0]') AS column_name,
         grantee, grantee_type, policy_name, priority FROM attached_masks
),
reach AS (
  SELECT u.user_name, a.* FROM users u JOIN att a ON a.grantee_type = 'user' AND a.grantee = u.user_name
  UNION ALL
  SELECT u.user_name, a.* FROM users u
  JOIN (SELECT DISTINCT member_name, parent_name FROM closure
        WHERE member_type = 'user' AND parent_type = 'role') c ON c.member_name = u.user_name
  JOIN att a ON a.grantee_type = 'role' AND a.grantee = c.parent_name
),
cand AS (
  SELECT user_name, database_name, schema_name, table_name, column_name, policy_name, priority, false AS is_public FROM reach
  UNION ALL
  SELECT k.user_name, a.database_name, a.schema_name, a.table_name, a.column_name, a.policy_name, a.priority, true
  FROM (SELECT DISTINCT user_name, database_name, schema_name, table_name, column_name FROM reach) k
  JOIN att a ON a.grantee_type = 'public' AND a.database_name = k.database_name
   AND a.schema_name = k.schema_name AND a.table_name = k.table_name AND a.column_name = k.column_name
)
SELECT user_name, database_name, schema_name, table_name, column_name, policy_name, priority,
       NOT is_public AS unmasked
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_name, database_name, schema_name, table_name, column_name
        ORDER BY priority DESC, is_public ASC, policy_name DESC) AS rn FROM cand)
WHERE rn = 1
