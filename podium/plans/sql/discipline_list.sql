-- uses model
SELECT DISTINCT nombre_disciplina FROM fact_medalla
