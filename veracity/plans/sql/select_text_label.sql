-- select_text_label: reference query for DuckDB over the landed tables, registered as views by name.
SELECT body AS text, verdict AS label FROM labeled_posts
