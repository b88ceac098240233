WITH r AS (
    SELECT seq, device_key, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day, wind_speed_mph
    FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL
      AND wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph)
), m AS (
    SELECT device_key, day, quantile_cont(wind_speed_mph, 0.5) AS median FROM r GROUP BY ALL
), d AS (
    SELECT r.*, m.median, abs(r.wind_speed_mph - m.median) AS dev FROM r JOIN m USING (device_key, day)
), mad AS (
    SELECT device_key, day, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY ALL
)
SELECT seq, device_key, day, wind_speed_mph, median, mad FROM d JOIN mad USING (device_key, day)
WHERE mad > 0 AND dev > 5 * mad
