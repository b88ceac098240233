SELECT device_key, min(seq) AS seq, arg_min(record_ts, seq) AS record_ts,
       arg_min(wind_speed_mph, seq) AS wind_speed_mph, count(*) AS alerts
FROM alerts WHERE device_key IS NOT NULL GROUP BY device_key
