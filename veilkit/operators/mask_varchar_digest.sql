-- MD5 digests of the text columns.
SELECT record_id, md5(email) AS email, md5(full_name) AS full_name FROM member_records
