-- uses model
SELECT coalesce(count(*) FILTER (WHERE tipo_medalla = 'gold') / nullif(count(*), 0), 0.0) AS cuota_oro FROM fact_core
