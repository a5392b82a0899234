WITH m AS (
    SELECT file_path, arg_max(declared_rows, (arrived_at, declared_rows)) AS declared_rows,
           arg_max(stage_day, (arrived_at, declared_rows)) AS mday
    FROM stage_manifest GROUP BY file_path
),
d AS (SELECT source_file, count(*) AS delivered_rows, min(stage_day) AS fday FROM medal_feed GROUP BY source_file)
SELECT coalesce(m.file_path, d.source_file) AS file_path, coalesce(m.mday, d.fday) AS stage_day,
       CAST(m.declared_rows AS BIGINT) AS declared_rows, CAST(coalesce(d.delivered_rows, 0) AS BIGINT) AS delivered_rows,
       CASE WHEN m.file_path IS NOT NULL AND d.source_file IS NULL THEN 'missing'
            WHEN m.file_path IS NULL THEN 'unannounced'
            WHEN m.declared_rows <> coalesce(d.delivered_rows, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM m FULL OUTER JOIN d ON m.file_path = d.source_file
