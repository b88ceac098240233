-- Both outputs of the dataflow: shutdown commands as 'alert' rows (state in the
-- desired columns) and expiring twin updates as 'twin' rows.
-- Uses the expiring twin updates as "ttl_updates".
SELECT 'alert' AS output, device_key, seq, channel, record_ts,
       "timestamp" AS desired_timestamp, wind_speed_mph AS desired_wind_speed_mph,
       'OFF' AS desired_power, 'DESIRED' AS desired_type,
       NULL::VARCHAR AS reported_timestamp, NULL::DOUBLE AS reported_wind_speed_mph,
       NULL::VARCHAR AS reported_power, NULL::VARCHAR AS reported_type
FROM alerts
UNION ALL
SELECT 'twin', device_key, seq, channel, record_ts, desired_timestamp, desired_wind_speed_mph,
       desired_power, desired_type, reported_timestamp, reported_wind_speed_mph,
       reported_power, reported_type
FROM ttl_updates
