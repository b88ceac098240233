SELECT channel, seq, any_value(device_key) AS device_key, any_value(record_ts) AS record_ts,
       count(*) AS copies
FROM (SELECT 'reported' AS channel, * FROM reported_events
      UNION ALL SELECT 'desired', * FROM desired_events)
GROUP BY channel, seq HAVING count(*) > 1
