SELECT
    station,
    date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS hour,
    count(*) AS n,
    count(*) FILTER (WHERE frequency_hz IS NULL OR (CAST(frequency_hz AS VARCHAR) = 'nan')) AS n_nan,
    min(frequency_hz) FILTER (WHERE NOT (CAST(frequency_hz AS VARCHAR) = 'nan')) AS min_hz,
    max(frequency_hz) FILTER (WHERE NOT (CAST(frequency_hz AS VARCHAR) = 'nan')) AS max_hz,
    avg(frequency_hz) FILTER (WHERE NOT (CAST(frequency_hz AS VARCHAR) = 'nan')) AS mean_hz,
    count(*) FILTER (WHERE NOT (CAST(dev_abs_hz AS VARCHAR) = 'nan') AND dev_abs_hz >= CAST(0.02 AS DOUBLE)) AS n_warn
FROM telemetry_archive
WHERE event_ts IS NOT NULL
GROUP BY ALL
