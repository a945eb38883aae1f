WITH counts AS (
    SELECT station, count(*) AS n
    FROM telemetry_archive
    WHERE event_ts IS NOT NULL AND station IS NOT NULL
      AND frequency_hz IS NOT NULL AND NOT (CAST(frequency_hz AS VARCHAR) = 'nan')
      AND deviation_hz IS NOT NULL AND NOT (CAST(deviation_hz AS VARCHAR) = 'nan')
      AND phase_deg IS NOT NULL AND NOT (CAST(phase_deg AS VARCHAR) = 'nan')
      AND dt IS NOT NULL AND NOT (CAST(dt AS VARCHAR) = 'nan')
    GROUP BY station
)
SELECT station, n, CAST(row_number() OVER (ORDER BY n DESC, station) - 1 AS DOUBLE) AS station_idx FROM counts
UNION ALL
SELECT NULL AS station, CAST(0 AS BIGINT) AS n, CAST(count(*) AS DOUBLE) AS station_idx FROM counts
