-- uses model
SELECT id_pais, nombre, total_medallas, CAST(medallas_oro + medallas_plata + medallas_bronce AS BIGINT) AS suma_calculada
FROM dim_pais WHERE total_medallas <> medallas_oro + medallas_plata + medallas_bronce
