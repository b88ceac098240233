-- Stored twins decoded slot by slot with the state rules; documents that are
-- not one JSON object, or with a slot that fails to decode, are left out.
WITH docs AS (
    SELECT device_key, dumped_at,
           CASE WHEN json_valid(twin_json) AND json_type(twin_json::JSON) = 'OBJECT'
                THEN twin_json::JSON END AS doc
    FROM twin_store_dump
), slots AS (
    SELECT device_key, dumped_at, s.slot, json_type(doc, '$.' || s.slot) AS st,
           json_extract(doc, '$.' || s.slot) AS obj
    FROM docs, (SELECT unnest(['desired', 'reported']) AS slot) s
    WHERE doc IS NOT NULL
), fields AS (
    SELECT *, coalesce(st, 'NULL') <> 'NULL' AND NOT (st = 'VARCHAR' AND obj->>'$' = '') AS present,
        json_type(obj, '$.timestamp') AS ts_type,
        json_type(obj, '$.wind_speed_mph') AS wind_type,
        json_extract_string(obj, '$.wind_speed_mph') AS wind_text,
        json_type(obj, '$.power') AS power_type, json_extract_string(obj, '$.power') AS power_text,
        json_type(obj, '$.type') AS type_type, json_extract_string(obj, '$.type') AS type_text
    FROM slots
), decoded AS (
    SELECT device_key, dumped_at, slot, present,
        CASE WHEN NOT present THEN NULL
             WHEN st <> 'OBJECT' THEN 'malformed_json'
             WHEN NOT (wind_type IS NULL OR wind_type = 'NULL'
                       OR (wind_type = 'VARCHAR' AND (wind_text = ''
                           OR regexp_full_match(wind_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           OR wind_text = 'NaN'))
                       OR wind_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 'bad_number'
             WHEN NOT ((power_type IS NULL OR power_type = 'NULL'
                        OR (power_type = 'VARCHAR' AND power_text IN ('', 'ON', 'OFF')))
                       AND (type_type IS NULL OR type_type = 'NULL'
                        OR (type_type = 'VARCHAR' AND type_text IN ('', 'DESIRED', 'REPORTED'))))
                  THEN 'bad_enum' END AS err,
        CASE WHEN ts_type = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp')
             WHEN ts_type IS NULL OR ts_type = 'NULL' THEN NULL
             ELSE json_extract(obj, '$.timestamp')::VARCHAR END AS "timestamp",
        CASE WHEN wind_type IS NULL OR wind_type = 'NULL' OR wind_text = '' THEN NULL
             ELSE TRY_CAST(wind_text AS DOUBLE) END AS wind_speed_mph,
        NULLIF(power_text, '') AS power, NULLIF(type_text, '') AS "type"
    FROM fields
)
SELECT device_key, any_value(dumped_at) AS dumped_at,
    bool_or(present) FILTER (WHERE slot = 'desired') AS desired_present,
    bool_or(present) FILTER (WHERE slot = 'reported') AS reported_present,
    any_value(CASE WHEN present THEN "timestamp" END) FILTER (WHERE slot = 'desired') AS desired_timestamp,
    any_value(CASE WHEN present THEN wind_speed_mph END) FILTER (WHERE slot = 'desired') AS desired_wind_speed_mph,
    any_value(CASE WHEN present THEN power END) FILTER (WHERE slot = 'desired') AS desired_power,
    any_value(CASE WHEN present THEN "type" END) FILTER (WHERE slot = 'desired') AS desired_type,
    any_value(CASE WHEN present THEN "timestamp" END) FILTER (WHERE slot = 'reported') AS reported_timestamp,
    any_value(CASE WHEN present THEN wind_speed_mph END) FILTER (WHERE slot = 'reported') AS reported_wind_speed_mph,
    any_value(CASE WHEN present THEN power END) FILTER (WHERE slot = 'reported') AS reported_power,
    any_value(CASE WHEN present THEN "type" END) FILTER (WHERE slot = 'reported') AS reported_type
FROM decoded GROUP BY device_key HAVING count(err) = 0
