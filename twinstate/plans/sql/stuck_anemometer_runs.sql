SELECT device_key, min(seq) AS start_seq, max(seq) AS end_seq, any_value(wind_speed_mph) AS wind_speed_mph,
       count(*) AS readings
FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> wind_speed_mph THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM (SELECT *, lag(wind_speed_mph) OVER (PARTITION BY device_key ORDER BY seq) AS prev
          FROM valid WHERE channel = 'reported' AND device_key IS NOT NULL
            AND wind_speed_mph IS NOT NULL AND NOT isnan(wind_speed_mph))
) GROUP BY device_key, run HAVING count(*) >= 5
