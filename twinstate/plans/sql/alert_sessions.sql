SELECT device_key, min(record_ts) AS session_start, max(record_ts) AS session_end,
       count(*) AS alerts, max(wind_speed_mph) AS max_wind
FROM (
    SELECT *, sum(new) OVER (PARTITION BY device_key ORDER BY record_ts, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM (
        SELECT *, CASE WHEN lag(record_ts) OVER (PARTITION BY device_key ORDER BY record_ts, seq) IS NULL
                         OR epoch_us(record_ts) - epoch_us(lag(record_ts) OVER (PARTITION BY device_key ORDER BY record_ts, seq)) >= 1800000000
                       THEN 1 ELSE 0 END AS new
        FROM alerts WHERE device_key IS NOT NULL
    )
) GROUP BY device_key, session
