-- FNV-1a 64-bit of 64-bit integers.
SELECT record_id, CASE WHEN account_no IS NULL THEN NULL ELSE (
  SELECT CASE WHEN h >= 9223372036854775808 THEN h - 18446744073709551616 ELSE h END::BIGINT FROM (
    SELECT list_reduce(
      list_transform(range(8), lambda k: (((account_no::HUGEINT + 18446744073709551616) % 18446744073709551616) >> (8 * k)) & 255),
      lambda acc, b: (xor(acc, b) * 1099511628211) % 18446744073709551616,
      14695981039346656037::HUGEINT) AS h)) END AS account_no FROM member_records
