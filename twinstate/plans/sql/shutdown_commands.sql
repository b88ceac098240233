SELECT channel, seq, device_key, record_ts, "timestamp", wind_speed_mph,
       'OFF' AS power, 'DESIRED' AS "type" FROM alerts
