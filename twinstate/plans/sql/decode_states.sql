SELECT channel, seq, device_key, record_ts, "timestamp", wind_speed_mph, power, "type"
FROM checked WHERE decoded
