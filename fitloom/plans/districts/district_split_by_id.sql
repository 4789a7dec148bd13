SELECT district_id,
    ('0x' || right(md5(unhex(
        array_to_string(list_reverse(regexp_extract_all(lpad(hex(district_id), 16, '0'), '..')), '')
    )), 2))::INT < 52 AS is_test,
    TRY_CAST(trunc(longitude * 1000 + latitude) AS BIGINT) AS location_id,
    ('0x' || right(md5(unhex(
        array_to_string(list_reverse(regexp_extract_all(lpad(hex(location_id), 16, '0'), '..')), '')
    )), 2))::INT < 52 AS is_test_by_location
FROM districts
