-- model_tables_io: reference query for DuckDB over the landed tables, registered as views by name.
SELECT model, feature_index, feature, idf, coef FROM published_model
