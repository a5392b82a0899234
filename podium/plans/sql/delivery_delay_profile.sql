WITH per AS (
    SELECT stage_day, CAST(stage_day - CAST(extracted_at AS DATE) AS INTEGER) AS retraso_dias, count(*) AS filas
    FROM medal_feed GROUP BY ALL
)
SELECT stage_day, retraso_dias, CAST(filas AS BIGINT) AS filas, filas / sum(filas) OVER (PARTITION BY stage_day) AS cuota
FROM per
