-- uses model
b AS (SELECT min(fecha_nacimiento) AS lo, max(fecha_nacimiento) AS hi FROM dim_atleta),
days AS (
    SELECT CAST(d AS DATE) AS fecha
    FROM b, range(make_date(year(b.lo), 1, 1), make_date(year(b.hi), 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    WHERE b.lo IS NOT NULL
)
SELECT fecha, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes_numero,
       ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
        'noviembre', 'diciembre'][month(fecha)] AS mes,
       CAST(quarter(fecha) AS INTEGER) AS trimestre_numero, 'Qtr ' || quarter(fecha) AS trimestre,
       CAST(day(fecha) AS INTEGER) AS dia
FROM days
