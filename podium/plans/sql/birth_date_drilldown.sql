-- uses model
d AS (
    SELECT CAST(year(fecha_nacimiento) AS INTEGER) AS anio, CAST(quarter(fecha_nacimiento) AS INTEGER) AS trimestre,
           CAST(month(fecha_nacimiento) AS INTEGER) AS mes, CAST(day(fecha_nacimiento) AS INTEGER) AS dia
    FROM fact_medalla WHERE fecha_nacimiento IS NOT NULL
)
SELECT 'total' AS nivel, CAST(NULL AS INTEGER) AS anio, CAST(NULL AS INTEGER) AS trimestre, CAST(NULL AS INTEGER) AS mes,
       CAST(NULL AS INTEGER) AS dia, CAST(count(*) AS BIGINT) AS medallas FROM d HAVING count(*) > 0
UNION ALL SELECT 'anio', anio, NULL, NULL, NULL, count(*) FROM d GROUP BY anio
UNION ALL SELECT 'trimestre', anio, trimestre, NULL, NULL, count(*) FROM d GROUP BY anio, trimestre
UNION ALL SELECT 'mes', anio, trimestre, mes, NULL, count(*) FROM d GROUP BY anio, trimestre, mes
UNION ALL SELECT 'dia', anio, trimestre, mes, dia, count(*) FROM d GROUP BY anio, trimestre, mes, dia
