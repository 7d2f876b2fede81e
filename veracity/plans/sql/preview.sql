-- preview: reference query for DuckDB over the landed tables, registered as views by name.
SELECT * FROM fake_articles ORDER BY article_id LIMIT 5
