-- uses model
fr AS (SELECT row_number() OVER () AS rid, * FROM fact_core),
sel AS (SELECT selection_id, field, chosen FROM report_selections),
kept AS (
    SELECT DISTINCT s.selection_id, f.rid
    FROM sel s JOIN fr f ON (
        s.chosen IS NULL OR len(s.chosen) = 0
        OR (s.field = 'nombre_disciplina' AND list_contains(list_transform(s.chosen, lambda x: lower(x)), lower(f.nombre_disciplina)))
        OR (s.field = 'nombre_deporte' AND list_contains(list_transform(s.chosen, lambda x: lower(x)), lower(f.nombre_deporte)))
        OR (s.field = 'tipo_medalla' AND list_contains(list_transform(s.chosen, lambda x: lower(x)), lower(f.tipo_medalla)))
        OR (s.field = 'nombre_pais' AND EXISTS (
            SELECT 1 FROM dim_pais p
            WHERE p.id_pais = f.id_pais AND list_contains(list_transform(s.chosen, lambda x: lower(x)), lower(p.nombre))))
    )
),
agg AS (
    SELECT k.selection_id, count(*) AS medallas, count(DISTINCT f.id_atleta) AS atletas,
           count(*) FILTER (WHERE f.tipo_medalla = 'gold') AS oro,
           count(*) FILTER (WHERE f.sexo = 'female') AS femeninas,
           count(*) FILTER (WHERE f.sexo = 'male') AS masculinas
    FROM kept k JOIN fr f ON k.rid = f.rid GROUP BY k.selection_id
)
SELECT s.selection_id,
       CAST(coalesce(a.medallas, 0) AS BIGINT) AS medallas,
       CAST(coalesce(a.atletas, 0) AS BIGINT) AS atletas,
       coalesce(a.medallas / nullif(a.atletas, 0), 0.0) AS medallas_por_atleta,
       coalesce(a.oro / nullif(a.medallas, 0), 0.0) AS cuota_oro,
       CAST(coalesce(a.femeninas, 0) AS BIGINT) AS femeninas,
       CAST(coalesce(a.masculinas, 0) AS BIGINT) AS masculinas
FROM sel s LEFT JOIN agg a ON s.selection_id = a.selection_id
