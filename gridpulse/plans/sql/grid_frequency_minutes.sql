SELECT date_trunc('minute', timezone('UTC', event_ts)) AS minute,
       count(*) AS n_readings,
       count(DISTINCT station) AS n_stations,
       avg(frequency_hz) AS mean_hz,
       min(frequency_hz) AS min_hz,
       max(frequency_hz) AS max_hz
FROM telemetry_archive
WHERE event_ts IS NOT NULL
  AND frequency_hz IS NOT NULL AND CAST(frequency_hz AS VARCHAR) <> 'nan'
  AND frequency_hz >= CAST(45 AS DOUBLE) AND frequency_hz <= CAST(55 AS DOUBLE)
GROUP BY ALL
