-- Expiring twin updates applied on top of the decoded store: each stored slot
-- is a pseudo input ahead of the key's records, at the key's dump time.
-- Uses the decoded store as "stored".
WITH restore_rows AS (
    SELECT device_key, seq, channel, record_ts, "timestamp", wind_speed_mph, power, "type",
           1 AS phase, seq AS ord, "type" AS slot_type, TRUE AS is_real
    FROM inputs
    UNION ALL
    SELECT device_key, NULL, NULL, dumped_at, desired_timestamp, desired_wind_speed_mph,
           desired_power, desired_type, 0, 0, 'DESIRED', FALSE
    FROM stored WHERE desired_present
    UNION ALL
    SELECT device_key, NULL, NULL, dumped_at, reported_timestamp, reported_wind_speed_mph,
           reported_power, reported_type, 0, 1, 'REPORTED', FALSE
    FROM stored WHERE reported_present
)
SELECT device_key, seq, channel, record_ts,
       d.timestamp AS desired_timestamp, d.wind_speed_mph AS desired_wind_speed_mph,
       d.power AS desired_power, d.type AS desired_type,
       r.timestamp AS reported_timestamp, r.wind_speed_mph AS reported_wind_speed_mph,
       r.power AS reported_power, r.type AS reported_type
FROM (
    SELECT *,
        last_value(CASE WHEN slot_type = 'DESIRED' THEN {'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"} END IGNORE NULLS)
            OVER (PARTITION BY device_key, epoch ORDER BY phase, ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d,
        last_value(CASE WHEN slot_type = 'REPORTED' THEN {'timestamp': "timestamp", 'wind_speed_mph': wind_speed_mph, 'power': power, 'type': "type"} END IGNORE NULLS)
            OVER (PARTITION BY device_key, epoch ORDER BY phase, ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
    FROM (
        SELECT *, sum(CASE WHEN clear THEN 1 ELSE 0 END)
                OVER (PARTITION BY device_key ORDER BY phase, ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch
        FROM (
            SELECT *, coalesce(c_last > 0 AND q >= c_last AND (q_before IS NULL OR q_before < c_last), FALSE) AS clear
            FROM (
                SELECT *, max(q) OVER (PARTITION BY device_key, rseg ORDER BY phase, ord
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS q_before
                FROM (
                    SELECT *,
                        CASE WHEN t_prev IS NOT NULL AND t - t % 300000000 > t_prev
                             THEN t - t % 300000000 END AS q
                    FROM (
                        SELECT *,
                            lag(t) OVER (PARTITION BY device_key ORDER BY phase, ord) AS t_prev,
                            coalesce(sum(CASE WHEN slot_type = 'REPORTED' THEN 1 ELSE 0 END) OVER (
                                PARTITION BY device_key ORDER BY phase, ord
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rseg,
                            last_value(CASE WHEN slot_type = 'REPORTED' THEN coalesce(c, -1) END IGNORE NULLS) OVER (
                                PARTITION BY device_key ORDER BY phase, ord
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_last
                        FROM (
                            SELECT *, epoch_us(record_ts) AS t,
                                (p + 604800000000) + (((-(p + 604800000000)) % 300000000) + 300000000) % 300000000 AS c
                            FROM (
                                SELECT *, CASE WHEN regexp_full_match("timestamp",
                                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                                    THEN epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS p
                                FROM restore_rows
                            )
                        )
                    )
                )
            )
        )
    )
) WHERE is_real AND d IS NOT NULL AND r IS NOT NULL
