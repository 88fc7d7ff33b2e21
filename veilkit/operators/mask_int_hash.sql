-- MurmurHash3 x86 32-bit, seed 0, of 32-bit integers.
SELECT record_id, CASE WHEN loyalty_points IS NULL THEN NULL ELSE (
  SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END::INTEGER FROM (
    SELECT xor(h3, h3 >> 16) AS h FROM (
      SELECT (xor(h2, h2 >> 13) * 3266489909) % 4294967296 AS h3 FROM (
        SELECT (xor(h1, h1 >> 16) * 2246822507) % 4294967296 AS h2 FROM (
          SELECT xor((((((k2 << 13) | (k2 >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), 4) AS h1 FROM (
            SELECT (((((k1 << 15) | (k1 >> 17)) % 4294967296) * 461845907) % 4294967296) AS k2 FROM (
              SELECT (((loyalty_points::HUGEINT + 4294967296) % 4294967296) * 3432918353) % 4294967296 AS k1))))))) END AS loyalty_points FROM member_records
