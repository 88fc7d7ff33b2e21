-- Constant masks of the other families, nulls included.
SELECT record_id, -999::SMALLINT AS age, -999.00::DECIMAL(12,2) AS balance, -999.0::FLOAT AS risk_score,
       -999.0::DOUBLE AS lifetime_value, false AS is_vip, DATE '0001-01-01' AS birth_date,
       TIMESTAMP '0001-01-01 00:00:00' AS signed_up_at,
       TIMESTAMPTZ '0001-01-01 00:00:00+00' AS last_login_at, '00:00:00' AS call_time,
       '00:00:00+00:00' AS call_time_tz, '{"*":"*"}' AS profile_json FROM member_records
