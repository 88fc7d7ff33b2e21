-- char(2) columns masked to '**'.
SELECT record_id, '**' AS country_code FROM member_records
