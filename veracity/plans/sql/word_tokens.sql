-- word_tokens: reference query for DuckDB over the landed tables, registered as views by name.
SELECT article_id, regexp_extract_all(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}') AS tokens FROM fake_articles
