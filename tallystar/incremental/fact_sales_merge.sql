-- VenteID is left out, as it numbers the rows in no set order.
SELECT * EXCLUDE (headers) FROM fact_versions WHERE headers = 'changed'
