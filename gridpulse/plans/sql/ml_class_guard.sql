WITH rows AS (
    SELECT CASE WHEN abs(deviation_hz) >= CAST(0.02 AS DOUBLE) OR abs(dt) >= CAST(120 AS DOUBLE)
                THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS label
    FROM telemetry_archive
    WHERE event_ts IS NOT NULL AND station IS NOT NULL
      AND frequency_hz IS NOT NULL AND NOT (CAST(frequency_hz AS VARCHAR) = 'nan')
      AND deviation_hz IS NOT NULL AND NOT (CAST(deviation_hz AS VARCHAR) = 'nan')
      AND phase_deg IS NOT NULL AND NOT (CAST(phase_deg AS VARCHAR) = 'nan')
      AND dt IS NOT NULL AND NOT (CAST(dt AS VARCHAR) = 'nan')
)
SELECT CAST(count(DISTINCT label) AS INTEGER) AS n_labels, count(DISTINCT label) < 2 AS refused FROM rows
