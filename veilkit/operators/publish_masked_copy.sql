-- Masked copy of member_records, every sensitive column masked.
SELECT record_id, md5(email) AS email, md5(full_name) AS full_name, '**' AS country_code, -999::SMALLINT AS age, CASE WHEN loyalty_points IS NULL THEN NULL ELSE (
  SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END::INTEGER FROM (
    SELECT xor(h3, h3 >> 16) AS h FROM (
      SELECT (xor(h2, h2 >> 13) * 3266489909) % 4294967296 AS h3 FROM (
        SELECT (xor(h1, h1 >> 16) * 2246822507) % 4294967296 AS h2 FROM (
          SELECT xor((((((k2 << 13) | (k2 >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), 4) AS h1 FROM (
            SELECT (((((k1 << 15) | (k1 >> 17)) % 4294967296) * 461845907) % 4294967296) AS k2 FROM (
              SELECT (((loyalty_points::HUGEINT + 4294967296) % 4294967296) * 3432918353) % 4294967296 AS k1))))))) END AS loyalty_points, CASE WHEN account_no IS NULL THEN NULL ELSE (
  SELECT CASE WHEN h >= 9223372036854775808 THEN h - 18446744073709551616 ELSE h END::BIGINT FROM (
    SELECT list_reduce(
      list_transform(range(8), lambda k: (((account_no::HUGEINT + 18446744073709551616) % 18446744073709551616) >> (8 * k)) & 255),
      lambda acc, b: (xor(acc, b) * 1099511628211) % 18446744073709551616,
      14695981039346656037::HUGEINT) AS h)) END AS account_no, -999.00::DECIMAL(12,2) AS balance, -999.0::FLOAT AS risk_score,
       -999.0::DOUBLE AS lifetime_value, false AS is_vip, DATE '0001-01-01' AS birth_date,
       TIMESTAMP '0001-01-01 00:00:00' AS signed_up_at,
       TIMESTAMPTZ '0001-01-01 00:00:00+00' AS last_login_at, '00:00:00' AS call_time,
       '00:00:00+00:00' AS call_time_tz, '{"*":"*"}' AS profile_json, ingested_at FROM member_records
