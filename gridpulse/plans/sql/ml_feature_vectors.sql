WITH rows AS (
    SELECT event_ts, station, frequency_hz, deviation_hz, phase_deg, dt,
           CAST(hour(timezone('UTC', event_ts)) AS DOUBLE) AS hour,
           abs(deviation_hz) AS dev_abs_hz, abs(dt) AS dt_abs,
           CASE WHEN abs(deviation_hz) >= CAST(0.02 AS DOUBLE) OR abs(dt) >= CAST(120 AS DOUBLE)
                THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS label
    FROM telemetry_archive
    WHERE event_ts IS NOT NULL AND station IS NOT NULL
      AND frequency_hz IS NOT NULL AND CAST(frequency_hz AS VARCHAR) <> 'nan'
      AND deviation_hz IS NOT NULL AND CAST(deviation_hz AS VARCHAR) <> 'nan'
      AND phase_deg IS NOT NULL AND CAST(phase_deg AS VARCHAR) <> 'nan'
      AND dt IS NOT NULL AND CAST(dt AS VARCHAR) <> 'nan'
),
counts AS (
    SELECT station, count(*) AS n FROM rows GROUP BY station
),
ranked AS (
    SELECT station, CAST(row_number() OVER (ORDER BY n DESC, station) - 1 AS DOUBLE) AS station_idx FROM counts
)
SELECT [r.frequency_hz, r.deviation_hz, r.phase_deg, r.dt, r.dev_abs_hz, r.dt_abs, r.hour, k.station_idx] AS features, r.label
FROM rows r JOIN ranked k ON k.station = r.station
