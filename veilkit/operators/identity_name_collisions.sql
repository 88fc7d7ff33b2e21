-- Identity names colliding when lower-cased.
SELECT lower(identity_name) AS folded_name, list_sort(list(DISTINCT identity_name)) AS identity_names,
       list_sort(list(DISTINCT identity_type)) AS identity_types, count(*) AS identities
FROM (SELECT DISTINCT identity_type, identity_name FROM db_identities)
GROUP BY 1 HAVING count(*) > 1
