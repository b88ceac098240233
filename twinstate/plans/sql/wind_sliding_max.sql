WITH readings AS (
    SELECT device_key, epoch_us(record_ts) AS t, wind_speed_mph FROM valid
    WHERE channel = 'reported' AND device_key IS NOT NULL AND wind_speed_mph IS NOT NULL
      AND NOT isnan(wind_speed_mph)
), placed AS (
    SELECT device_key, (t - t % 300000000) - k * 300000000 AS ws, wind_speed_mph
    FROM readings, (SELECT unnest([0, 1]) AS k)
)
SELECT device_key, make_timestamptz(ws) AS window_start, count(*) AS readings,
       max(wind_speed_mph) AS max_wind
FROM placed GROUP BY device_key, ws
