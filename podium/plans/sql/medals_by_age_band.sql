-- uses model
banded AS (
    SELECT CASE WHEN fecha_nacimiento IS NOT NULL THEN
        printf('%02d-%02d', CAST(floor((2024 - year(fecha_nacimiento)) / 5) * 5 AS INTEGER),
                            CAST(floor((2024 - year(fecha_nacimiento)) / 5) * 5 + 4 AS INTEGER)) END AS banda_edad
    FROM fact_medalla
)
SELECT banda_edad, CAST(count(*) AS BIGINT) AS medallas FROM banded
WHERE banda_edad IS NOT NULL AND banda_edad <> '2020-2024' GROUP BY banda_edad
