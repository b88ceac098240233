SELECT (date_trunc('hour', record_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour_start, count(*) AS alerts,
       count(DISTINCT device_key) AS devices
FROM alerts GROUP BY ALL
