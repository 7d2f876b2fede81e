-- lowercase_text: reference query for DuckDB over the landed tables, registered as views by name.
SELECT article_id, lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))) AS text_out FROM fake_articles
