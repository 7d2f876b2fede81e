-- top_model_terms: reference query for DuckDB over the landed tables, registered as views by name.
WITH t AS (SELECT feature AS term, idf, coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index >= 0), r AS (SELECT 'REAL' AS direction, term, coef FROM t ORDER BY coef DESC, term LIMIT 20), f AS (SELECT 'FAKE' AS direction, term, coef FROM t ORDER BY coef ASC, term LIMIT 20), a AS (SELECT * FROM r UNION ALL SELECT * FROM f) SELECT direction, CAST(row_number() OVER (PARTITION BY direction ORDER BY abs(coef) DESC, term) AS INTEGER) AS rank, term, coef FROM a
