WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM alert_feed
    WHERE value IS NOT NULL
),
objects AS (
    SELECT topic, "partition", "offset", v FROM records
    WHERE json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v ELSE 'null' END) = 'OBJECT'
      AND NOT regexp_matches(v, '[:,\[]\s*-?(NaN|Infinity)\s*[,\]}]')
)
SELECT
    topic, "partition", "offset",
    CASE WHEN json_type(v, '$."@timestamp"') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(v, '$."@timestamp"'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$."@timestamp"') AS TIMESTAMPTZ)) END AS alert_ts,
    CASE WHEN json_type(v, '$.alert_generated_at') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(v, '$.alert_generated_at'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.alert_generated_at') AS TIMESTAMPTZ)) END AS alert_generated_at,
    CASE WHEN json_type(v, '$.event_type') = 'VARCHAR' THEN json_extract_string(v, '$.event_type') END AS event_type,
    CASE WHEN json_type(v, '$.detector') = 'VARCHAR' THEN json_extract_string(v, '$.detector') END AS detector,
    CASE WHEN json_type(v, '$.alert_type') = 'VARCHAR' THEN json_extract_string(v, '$.alert_type') END AS alert_type,
    CASE WHEN json_type(v, '$.reason') = 'VARCHAR' THEN json_extract_string(v, '$.reason') END AS reason,
    CASE WHEN json_type(v, '$.severity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.severity') AS INTEGER)
         WHEN json_type(v, '$.severity') = 'DOUBLE' AND CAST(json_extract(v, '$.severity') AS DOUBLE) = floor(CAST(json_extract(v, '$.severity') AS DOUBLE))
         THEN TRY_CAST(CAST(json_extract(v, '$.severity') AS DOUBLE) AS INTEGER) END AS severity,
    CASE WHEN json_type(v, '$.grid') = 'VARCHAR' THEN json_extract_string(v, '$.grid') END AS grid,
    CASE WHEN json_type(v, '$.station') = 'VARCHAR' THEN json_extract_string(v, '$.station') END AS station,
    CASE WHEN json_type(v, '$.source') = 'VARCHAR' THEN json_extract_string(v, '$.source') END AS source,
    CASE WHEN json_type(v, '$.raw') IS NOT NULL AND json_type(v, '$.raw') <> 'NULL'
         THEN CAST(json_extract(v, '$.raw') AS VARCHAR) END AS raw
FROM objects
