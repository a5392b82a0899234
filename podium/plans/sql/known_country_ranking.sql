-- uses model
SELECT id_pais, nombre, total_medallas, medallas_oro, medallas_plata, medallas_bronce,
       CAST(rank() OVER (ORDER BY total_medallas DESC) AS INTEGER) AS posicion
FROM dim_pais WHERE es_pais_conocido
