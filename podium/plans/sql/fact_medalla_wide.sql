-- uses model
del AS (SELECT wikidata_id_delegacion, min(nombre) AS nombre_delegacion FROM silver_delegacion GROUP BY wikidata_id_delegacion)
SELECT f.id_medalla, f.tipo_medalla, f.id_atleta, f.nombre_atleta, f.fecha_nacimiento, f.sexo, f.lugar_nacimiento,
       f.region_nacimiento, f.lat_nacimiento, f.lon_nacimiento, f.id_pais, f.nombre_pais, f.codigo_iso2_pais,
       f.codigo_iso3_pais, f.codigo_coi_pais, f.id_delegacion, d.nombre_delegacion, f.id_evento, f.nombre_evento,
       f.nombre_disciplina, f.nombre_deporte, f.id_nuts3, f.nombre_nuts3, f.id_nuts2, f.nombre_nuts2, f.id_nuts1,
       f.nombre_nuts1, f.id_nuts0, f.nombre_pais_nuts
FROM fact_core f LEFT JOIN del d ON f.id_delegacion = d.wikidata_id_delegacion
