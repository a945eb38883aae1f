WITH rows AS (
    SELECT abs(dt) AS score,
           abs(deviation_hz) >= CAST(0.02 AS DOUBLE) OR abs(dt) >= CAST(120 AS DOUBLE) AS positive
    FROM telemetry_archive
    WHERE event_ts IS NOT NULL AND station IS NOT NULL
      AND frequency_hz IS NOT NULL AND NOT (CAST(frequency_hz AS VARCHAR) = 'nan')
      AND deviation_hz IS NOT NULL AND NOT (CAST(deviation_hz AS VARCHAR) = 'nan')
      AND phase_deg IS NOT NULL AND NOT (CAST(phase_deg AS VARCHAR) = 'nan')
      AND dt IS NOT NULL AND NOT (CAST(dt AS VARCHAR) = 'nan')
),
by_score AS (
    SELECT score, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
    FROM rows GROUP BY score
),
ranked AS (
    SELECT pos, neg,
           coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM by_score
)
SELECT
    CAST(sum(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) AS auc,
    CAST(sum(pos) AS BIGINT) AS n_pos,
    CAST(sum(neg) AS BIGINT) AS n_neg
FROM ranked
