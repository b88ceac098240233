SELECT device_key, start_seq, start_ts, lead(start_ts) OVER (PARTITION BY device_key ORDER BY start_seq) AS end_ts,
       power, readings
FROM (
    SELECT device_key, run, min(seq) AS start_seq, arg_min(record_ts, seq) AS start_ts,
           any_value(power) AS power, count(*) AS readings
    FROM (
        SELECT *, sum(CASE WHEN prev IS NULL OR prev <> power THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
        FROM (SELECT *, lag(power) OVER (PARTITION BY device_key ORDER BY seq) AS prev
              FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL AND power IS NOT NULL)
    ) GROUP BY device_key, run
)
