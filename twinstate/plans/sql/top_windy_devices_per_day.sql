SELECT day, rank::INTEGER AS rank, device_key, max_wind FROM (
    SELECT day, device_key, max_wind,
           row_number() OVER (PARTITION BY day ORDER BY max_wind DESC, device_key ASC) AS rank
    FROM (
        SELECT CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day, device_key,
               max(wind_speed_mph) AS max_wind
        FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL
          AND wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph)
        GROUP BY ALL
    )
) WHERE rank <= 10
