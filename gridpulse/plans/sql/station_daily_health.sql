WITH rows AS (
    SELECT station, CAST(timezone('UTC', event_ts) AS DATE) AS day, frequency_hz AS f, dev_abs_hz AS dev, dt,
           frequency_hz IS NOT NULL AND CAST(frequency_hz AS VARCHAR) <> 'nan'
               AND frequency_hz >= CAST(45 AS DOUBLE) AND frequency_hz <= CAST(55 AS DOUBLE) AS ok,
           CAST(dev_abs_hz AS VARCHAR) <> 'nan' AS dev_ok
    FROM telemetry_archive
    WHERE event_ts IS NOT NULL
)
SELECT station, day,
       count(*) AS n,
       count(*) FILTER (WHERE NOT ok) AS n_implausible,
       count(*) FILTER (WHERE ok AND (f < CAST(49.9 AS DOUBLE) OR f > CAST(50.1 AS DOUBLE))) AS n_out_of_band,
       count(*) FILTER (WHERE dev_ok AND dev >= CAST(0.02 AS DOUBLE) AND dev < CAST(0.05 AS DOUBLE)) AS n_warn,
       count(*) FILTER (WHERE dev_ok AND dev >= CAST(0.05 AS DOUBLE)) AS n_crit,
       count(*) FILTER (WHERE abs(dt) >= CAST(120 AS DOUBLE)) AS n_stale_offset,
       max(abs(f - CAST(50 AS DOUBLE)) * CAST(1000 AS DOUBLE)) FILTER (WHERE ok) AS max_abs_deviation_mhz
FROM rows
GROUP BY ALL
