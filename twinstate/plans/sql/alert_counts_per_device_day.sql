SELECT device_key, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts,
       max(wind_speed_mph) AS max_wind
FROM alerts GROUP BY ALL
