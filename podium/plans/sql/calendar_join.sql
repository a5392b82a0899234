-- uses model
b AS (SELECT min(fecha_nacimiento) AS lo, max(fecha_nacimiento) AS hi FROM dim_atleta),
cal AS (
    SELECT CAST(d AS DATE) AS fecha
    FROM b, range(make_date(year(b.lo), 1, 1), make_date(year(b.hi), 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    WHERE b.lo IS NOT NULL
)
SELECT f.*, CAST(year(c.fecha) AS INTEGER) AS anio, CAST(month(c.fecha) AS INTEGER) AS mes_numero,
       ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
        'noviembre', 'diciembre'][month(c.fecha)] AS mes,
       CAST(quarter(c.fecha) AS INTEGER) AS trimestre_numero, 'Qtr ' || quarter(c.fecha) AS trimestre,
       CAST(day(c.fecha) AS INTEGER) AS dia
FROM fact_medalla f LEFT JOIN cal c ON f.fecha_nacimiento = c.fecha
