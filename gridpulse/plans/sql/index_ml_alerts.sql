WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM alert_feed
    WHERE topic = 'frequency.ml-alerts' AND value IS NOT NULL
),
written AS (
    SELECT topic || '-' || CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS doc_id, v AS document
    FROM records
    WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT doc_id, document, 'written' AS origin FROM written
UNION ALL
SELECT doc_id, document, 'kept' AS origin FROM alert_index
WHERE doc_id NOT IN (SELECT doc_id FROM written)
