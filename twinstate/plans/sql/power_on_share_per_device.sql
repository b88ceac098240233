SELECT device_key, count(*) AS readings, count(*) FILTER (WHERE power = 'ON') AS on_readings,
       count(*) FILTER (WHERE power IS NULL) AS null_power,
       (count(*) FILTER (WHERE power = 'ON'))::DOUBLE / count(*) AS on_share
FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL GROUP BY device_key
