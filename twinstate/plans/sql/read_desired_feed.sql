SELECT 'desired' AS channel, seq, any_value(device_key) AS device_key,
       any_value(record_ts) AS record_ts, any_value(payload) AS payload
FROM desired_events GROUP BY seq
