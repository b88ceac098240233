-- Uses the current twins as "twins".
SELECT device_key, desired_power, reported_power, desired_timestamp, reported_timestamp FROM twins
WHERE coalesce(desired_timestamp, desired_wind_speed_mph::VARCHAR, desired_power, desired_type) IS NOT NULL
  AND coalesce(reported_timestamp, reported_wind_speed_mph::VARCHAR, reported_power, reported_type) IS NOT NULL
  AND desired_power IS DISTINCT FROM reported_power
