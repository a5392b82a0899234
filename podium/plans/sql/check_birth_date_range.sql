-- uses model
SELECT wikidata_id_atleta, fecha_nacimiento FROM silver_atleta
WHERE fecha_nacimiento IS NOT NULL AND (fecha_nacimiento < DATE '1900-01-01' OR fecha_nacimiento > DATE '2008-12-31')
