SELECT device_key, coalesce(bool_or("type" = 'DESIRED'), FALSE) AS has_desired,
       coalesce(bool_or("type" = 'REPORTED'), FALSE) AS has_reported, count(*) AS inputs
FROM inputs GROUP BY device_key
HAVING NOT (coalesce(bool_or("type" = 'DESIRED'), FALSE) AND coalesce(bool_or("type" = 'REPORTED'), FALSE))
