WITH marked AS (
    SELECT *, coalesce(made_at - lag(made_at) OVER (PARTITION BY session_key ORDER BY made_at) > INTERVAL 24 HOUR, true) AS opens
    FROM report_selections
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY session_key ORDER BY made_at) AS visit FROM marked
)
SELECT session_key, min(made_at) AS inicio, max(made_at) AS fin, count(*) AS selecciones, count(DISTINCT page) AS paginas
FROM numbered GROUP BY session_key, visit
