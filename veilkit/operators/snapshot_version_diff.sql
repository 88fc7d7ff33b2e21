-- Grant statements added and removed between snapshot versions.
WITH sets AS (
  SELECT project_name, created_timestamp AS version_ts, list(DISTINCT g) AS stmts
  FROM grant_snapshots LEFT JOIN unnest(grants) AS t(g) ON true
  GROUP BY ALL
),
ordered AS (
  SELECT *, lag(version_ts) OVER (PARTITION BY project_name ORDER BY version_ts) AS previous_ts,
         lag(stmts) OVER (PARTITION BY project_name ORDER BY version_ts) AS prev_stmts
  FROM sets
)
SELECT project_name, version_ts, previous_ts,
       len(list_filter(list_filter(stmts, lambda s: s IS NOT NULL),
           lambda s: NOT list_contains(coalesce(prev_stmts, []), s))) AS added,
       len(list_filter(list_filter(coalesce(prev_stmts, []), lambda s: s IS NOT NULL),
           lambda s: NOT list_contains(stmts, s))) AS removed
FROM ordered
