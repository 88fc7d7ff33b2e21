-- One row per masking document, model entry and column.
WITH mdocs AS (
  SELECT DISTINCT ON (doc_id) doc_id, project_name, submitted_at, body FROM masking_docs
),
entries AS (
  SELECT d.doc_id, d.project_name, d.submitted_at, r.i::INT AS entry_order,
         json_keys(json_extract(d.body, '$.configuration[' || r.i || ']'))[1] AS model_name,
         json_extract(d.body, '$.configuration[' || r.i || ']') AS entry
  FROM mdocs d, range(0, coalesce(json_array_length(d.body, '$.configuration'), 0)::BIGINT) AS r(i)
),
entry_specs AS (
  SELECT *, json_extract(entry, '$."' || model_name || '"') AS spec FROM entries
),
entry_columns AS (
  SELECT e.doc_id, e.project_name, e.submitted_at, e.entry_order, e.model_name,
         c.i::INT AS column_order,
         json_keys(json_extract(e.spec, '$.columns[' || c.i || ']'))[1] AS column_name,
         json_extract(e.spec, '$.columns[' || c.i || ']') AS col
  FROM entry_specs e, range(0, coalesce(json_array_length(e.spec, '$.columns'), 0)::BIGINT) AS c(i)
),
mflat AS (
  SELECT doc_id, project_name, submitted_at, entry_order, model_name, column_order, column_name,
         coalesce(json_extract_string(json_extract(col, '$."' || column_name || '"'), '$.users_with_access[*]'), []::VARCHAR[]) AS users_with_access,
         coalesce(json_extract_string(json_extract(col, '$."' || column_name || '"'), '$.roles_with_access[*]'), []::VARCHAR[]) AS roles_with_access
  FROM entry_columns
  UNION ALL
  SELECT doc_id, project_name, submitted_at, entry_order, model_name, NULL, NULL, NULL, NULL
  FROM entry_specs e
  WHERE coalesce(json_array_length(e.spec, '$.columns'), 0) = 0
)

SELECT * FROM mflat
