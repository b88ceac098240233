SELECT device_key, seq, channel, record_ts,
       d.timestamp AS desired_timestamp, d.wind_speed_mph AS desired_wind_speed_mph,
       d.power AS desired_power, d.type AS desired_type,
       r.timestamp AS reported_timestamp, r.wind_speed_mph AS reported_wind_speed_mph,
       r.power AS reported_power, r.type AS reported_type
FROM (
    SELECT *,
        last_value(CASE WHEN "type" = 'DESIRED' THEN {'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"} END IGNORE NULLS)
            OVER (PARTITION BY device_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d,
        last_value(CASE WHEN "type" = 'REPORTED' THEN {'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"} END IGNORE NULLS)
            OVER (PARTITION BY device_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
    FROM inputs
) WHERE d IS NOT NULL AND r IS NOT NULL
