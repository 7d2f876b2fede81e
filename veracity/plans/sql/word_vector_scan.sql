-- word_vector_scan: reference query for DuckDB over the landed tables, registered as views by name.
SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM word_vectors WHERE len(vector) = 100 AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
