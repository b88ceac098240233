SELECT device_key, (date_trunc('hour', record_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour_start, count(*) AS readings,
       min(wind_speed_mph) AS min_wind, avg(wind_speed_mph) AS avg_wind, max(wind_speed_mph) AS max_wind
FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL AND wind_speed_mph IS NOT NULL
  AND NOT isnan(wind_speed_mph)
GROUP BY ALL
