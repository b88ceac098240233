-- Uses the twin updates as "updates".
SELECT device_key, seq, record_ts AS valid_from,
       lead(record_ts) OVER (PARTITION BY device_key ORDER BY seq) AS valid_to,
       desired_timestamp, desired_wind_speed_mph, desired_power, desired_type,
       reported_timestamp, reported_wind_speed_mph, reported_power, reported_type
FROM updates
