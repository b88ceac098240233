-- Every distinct record of both feeds, decoded and checked: the decoded
-- state fields, whether the payload decodes, whether the reading is
-- dangerous, and the first reason the record is invalid (null if valid).
records AS (
    SELECT 'reported' AS channel, seq, any_value(device_key) AS device_key,
           any_value(record_ts) AS record_ts, any_value(payload) AS payload
    FROM reported_events GROUP BY seq
    UNION ALL
    SELECT 'desired', seq, any_value(device_key), any_value(record_ts), any_value(payload)
    FROM desired_events GROUP BY seq
),
parsed AS (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload)
                    AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS doc
    FROM records
),
fields AS (
    SELECT *,
        json_type(doc, '$.timestamp') AS ts_type,
        json_type(doc, '$.wind_speed_mph') AS wind_type,
        json_extract_string(doc, '$.wind_speed_mph') AS wind_text,
        json_type(doc, '$.power') AS power_type,
        json_extract_string(doc, '$.power') AS power_text,
        json_type(doc, '$.type') AS type_type,
        json_extract_string(doc, '$.type') AS type_text
    FROM parsed
),
typed AS (
    SELECT *,
        CASE WHEN wind_type IS NULL OR wind_type = 'NULL' THEN TRUE
             WHEN wind_type = 'VARCHAR' THEN wind_text = ''
                  OR regexp_full_match(wind_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR wind_text = 'NaN'
             WHEN wind_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRUE
             ELSE FALSE END AS wind_ok,
        (power_type IS NULL OR power_type = 'NULL'
         OR (power_type = 'VARCHAR' AND power_text IN ('', 'ON', 'OFF'))) AS power_ok,
        (type_type IS NULL OR type_type = 'NULL'
         OR (type_type = 'VARCHAR' AND type_text IN ('', 'DESIRED', 'REPORTED'))) AS type_ok
    FROM fields
),
decoded AS (
    SELECT channel, seq, device_key, record_ts, payload,
        CASE WHEN payload IS NULL THEN 'null_payload'
             WHEN doc IS NULL THEN 'malformed_json'
             WHEN NOT wind_ok THEN 'bad_number'
             WHEN NOT (power_ok AND type_ok) THEN 'bad_enum' END AS codec_error,
        CASE WHEN ts_type = 'VARCHAR' THEN json_extract_string(doc, '$.timestamp')
             WHEN ts_type IS NULL OR ts_type = 'NULL' THEN NULL
             ELSE json_extract(doc, '$.timestamp')::VARCHAR END AS "timestamp",
        CASE WHEN wind_type IS NULL OR wind_type = 'NULL' OR wind_text = '' THEN NULL
             ELSE TRY_CAST(wind_text AS DOUBLE) END AS wind_speed_mph,
        NULLIF(power_text, '') AS power,
        NULLIF(type_text, '') AS "type"
    FROM typed
),
checked AS (
    SELECT channel, seq, device_key, record_ts, payload,
        CASE WHEN codec_error IS NULL THEN "timestamp" END AS "timestamp",
        CASE WHEN codec_error IS NULL THEN wind_speed_mph END AS wind_speed_mph,
        CASE WHEN codec_error IS NULL THEN power END AS power,
        CASE WHEN codec_error IS NULL THEN "type" END AS "type",
        codec_error IS NULL AS decoded,
        coalesce(codec_error IS NULL AND channel = 'reported' AND wind_speed_mph > 65
                 AND NOT isnan(wind_speed_mph) AND power = 'ON', FALSE) AS dangerous,
        coalesce(codec_error,
                 CASE WHEN channel = 'reported' AND wind_speed_mph IS NULL THEN 'missing_wind' END,
                 CASE WHEN device_key IS NULL AND NOT coalesce(
                          channel = 'reported' AND wind_speed_mph > 65
                          AND NOT isnan(wind_speed_mph) AND power = 'ON', FALSE)
                      THEN 'null_key' END) AS reason
    FROM decoded
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
alerts AS (SELECT * FROM valid WHERE dangerous),
inputs AS (
    SELECT * FROM valid WHERE channel = 'desired' OR NOT dangerous
)
