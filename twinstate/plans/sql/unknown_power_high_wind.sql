SELECT channel, seq, device_key, record_ts, "timestamp", wind_speed_mph, power, "type"
FROM valid WHERE channel = 'reported' AND wind_speed_mph > 65 AND NOT isnan(wind_speed_mph)
  AND power IS NULL
