-- uses model
SELECT coalesce(count(*) FILTER (WHERE sexo = 'female') / nullif(count(*), 0), 0.0) AS cuota_femenina FROM fact_core
