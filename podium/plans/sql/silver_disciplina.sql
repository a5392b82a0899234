-- uses model
SELECT * FROM silver_disciplina
