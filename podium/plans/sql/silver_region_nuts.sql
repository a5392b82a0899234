-- uses model
SELECT * FROM silver_region_nuts
