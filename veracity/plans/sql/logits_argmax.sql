-- logits_argmax: reference query for DuckDB over the landed tables, registered as views by name.
SELECT article_id, run_id, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction FROM (SELECT DISTINCT article_id, run_id, logits FROM encoder_logits WHERE logits IS NOT NULL)
