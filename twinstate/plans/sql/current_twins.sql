SELECT device_key,
    d.timestamp AS desired_timestamp, d.wind_speed_mph AS desired_wind_speed_mph,
    d.power AS desired_power, d.type AS desired_type,
    r.timestamp AS reported_timestamp, r.wind_speed_mph AS reported_wind_speed_mph,
    r.power AS reported_power, r.type AS reported_type
FROM (
    SELECT device_key,
        arg_max({'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"}, seq)
            FILTER (WHERE "type" = 'DESIRED') AS d,
        arg_max({'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"}, seq)
            FILTER (WHERE "type" = 'REPORTED') AS r
    FROM inputs GROUP BY device_key
)
