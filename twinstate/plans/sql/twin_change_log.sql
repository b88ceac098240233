-- Uses the twin updates as "updates".
SELECT device_key, seq, channel, record_ts, desired_timestamp, desired_wind_speed_mph, desired_power,
       desired_type, reported_timestamp, reported_wind_speed_mph, reported_power, reported_type
FROM (
    SELECT *, lag({'a': desired_timestamp, 'b': desired_wind_speed_mph, 'c': desired_power, 'd': desired_type,
                   'e': reported_timestamp, 'f': reported_wind_speed_mph, 'g': reported_power, 'h': reported_type})
              OVER (PARTITION BY device_key ORDER BY seq) AS prev,
              {'a': desired_timestamp, 'b': desired_wind_speed_mph, 'c': desired_power, 'd': desired_type,
               'e': reported_timestamp, 'f': reported_wind_speed_mph, 'g': reported_power, 'h': reported_type} AS cur,
              row_number() OVER (PARTITION BY device_key ORDER BY seq) AS n
    FROM updates
) WHERE n = 1 OR cur IS DISTINCT FROM prev
