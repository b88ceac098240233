-- Exponentially weighted moving average (alpha 0.3) per device in seq order,
-- by recursion over each device's numbered readings.
WITH RECURSIVE numbered AS (
    SELECT seq, device_key, wind_speed_mph,
           row_number() OVER (PARTITION BY device_key ORDER BY seq) AS n
    FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL
      AND wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph)
), smoothed AS (
    SELECT seq, device_key, wind_speed_mph, n, wind_speed_mph AS ewma FROM numbered WHERE n = 1
    UNION ALL
    SELECT x.seq, x.device_key, x.wind_speed_mph, x.n, 0.3 * x.wind_speed_mph + 0.7 * s.ewma
    FROM smoothed s JOIN numbered x ON x.device_key = s.device_key AND x.n = s.n + 1
)
SELECT seq, device_key, wind_speed_mph, ewma FROM smoothed
