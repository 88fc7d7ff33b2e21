-- Project policies not registered yet.
WITH fams(family) AS (VALUES ('varchar'), ('char'), ('smallint'), ('int'), ('bigint'), ('decimal'),
  ('real'), ('double_precision'), ('date'), ('timestamp'), ('timestamptz'), ('time'), ('timetz'),
  ('boolean'), ('super')),
kinds(kind) AS (VALUES ('mask'), ('unmask'))
SELECT p.project_name, p.project_name || '_' || k.kind || '_' || f.family AS policy_name, f.family, k.kind
FROM (SELECT DISTINCT project_name FROM manifest_nodes) p, fams f, kinds k
WHERE p.project_name || '_' || k.kind || '_' || f.family NOT IN (SELECT policy_name FROM attached_masks)
