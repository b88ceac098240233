-- The keyed twin table after all input: each key's twin after its last input
-- (expiring updates), then one sweep at the 5-minute grid instant at or before the
-- latest record time of all twin inputs.
WITH states AS (
SELECT device_key, seq, channel, record_ts, d, r,
       d.timestamp AS desired_timestamp, d.wind_speed_mph AS desired_wind_speed_mph,
       d.power AS desired_power, d.type AS desired_type,
       r.timestamp AS reported_timestamp, r.wind_speed_mph AS reported_wind_speed_mph,
       r.power AS reported_power, r.type AS reported_type
FROM (
    SELECT *,
        last_value(CASE WHEN "type" = 'DESIRED' THEN {'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"} END IGNORE NULLS)
            OVER (PARTITION BY device_key, epoch ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d,
        last_value(CASE WHEN "type" = 'REPORTED' THEN {'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"} END IGNORE NULLS)
            OVER (PARTITION BY device_key, epoch ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
    FROM (
        SELECT *, sum(CASE WHEN clear THEN 1 ELSE 0 END)
                OVER (PARTITION BY device_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch
        FROM (
            SELECT *, coalesce(c_last > 0 AND q >= c_last AND (q_before IS NULL OR q_before < c_last), FALSE) AS clear
            FROM (
                SELECT *, max(q) OVER (PARTITION BY device_key, rseg ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS q_before
                FROM (
                    SELECT *,
                        CASE WHEN t_prev IS NOT NULL AND t - t % 300000000 > t_prev
                             THEN t - t % 300000000 END AS q
                    FROM (
                        SELECT *,
                            lag(t) OVER (PARTITION BY device_key ORDER BY seq) AS t_prev,
                            coalesce(sum(CASE WHEN "type" = 'REPORTED' THEN 1 ELSE 0 END) OVER (
                                PARTITION BY device_key ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rseg,
                            last_value(CASE WHEN "type" = 'REPORTED' THEN coalesce(c, -1) END IGNORE NULLS) OVER (
                                PARTITION BY device_key ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_last
                        FROM (
                            SELECT *, epoch_us(record_ts) AS t,
                                (p + 604800000000) + (((-(p + 604800000000)) % 300000000) + 300000000) % 300000000 AS c
                            FROM (
                                SELECT *, CASE WHEN regexp_full_match("timestamp",
                                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                                    THEN epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS p
                                FROM inputs
                            )
                        )
                    )
                )
            )
        )
    )
)
), last AS (
    SELECT device_key, arg_max({'d': d, 'r': r, 'seq': seq, 'ts': record_ts}, seq) AS l
    FROM states GROUP BY device_key
), fleet_end AS (
    SELECT epoch_us(max(record_ts)) - epoch_us(max(record_ts)) % 300000000 AS s FROM inputs
)
SELECT device_key,
       l.d.timestamp AS desired_timestamp, l.d.wind_speed_mph AS desired_wind_speed_mph,
       l.d.power AS desired_power, l.d.type AS desired_type,
       l.r.timestamp AS reported_timestamp, l.r.wind_speed_mph AS reported_wind_speed_mph,
       l.r.power AS reported_power, l.r.type AS reported_type,
       l.seq AS last_seq, l.ts AS last_record_ts
FROM last, fleet_end
WHERE NOT coalesce(l.r IS NOT NULL AND s > epoch_us(l.ts)
                   AND s - CASE WHEN regexp_full_match(l.r.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                                THEN epoch_us(TRY_CAST(l.r.timestamp AS TIMESTAMPTZ)) END >= 604800000000, FALSE)
