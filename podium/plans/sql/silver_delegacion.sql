-- uses model
SELECT * FROM silver_delegacion
