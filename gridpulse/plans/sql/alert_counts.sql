WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM alert_feed
    WHERE value IS NOT NULL
),
objects AS (
    SELECT * FROM records WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
docs AS (
    SELECT
        topic, "partition", "offset",
        CASE WHEN json_type(v, '$."@timestamp"') = 'VARCHAR'
             THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$."@timestamp"') AS TIMESTAMPTZ)) END AS alert_ts,
        CASE WHEN json_type(v, '$.detector') = 'VARCHAR' THEN json_extract_string(v, '$.detector') END AS detector,
        CASE WHEN json_type(v, '$.alert_type') = 'VARCHAR' THEN json_extract_string(v, '$.alert_type') END AS alert_type,
        CASE WHEN json_type(v, '$.reason') = 'VARCHAR' THEN json_extract_string(v, '$.reason') END AS reason,
        CASE WHEN json_type(v, '$.severity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.severity') AS INTEGER) END AS severity,
        CASE WHEN json_type(v, '$.station') = 'VARCHAR' THEN json_extract_string(v, '$.station') END AS station
    FROM objects
)
SELECT date_trunc('hour', alert_ts) AS hour, detector, alert_type, count(*) AS n
FROM docs
WHERE alert_ts IS NOT NULL
GROUP BY ALL
