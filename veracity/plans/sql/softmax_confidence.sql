-- softmax_confidence: reference query for DuckDB over the landed tables, registered as views by name.
SELECT article_id, run_id, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction, CASE CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) WHEN 0 THEN 'FAKE' WHEN 1 THEN 'REAL' END AS label_name, 1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS score FROM (SELECT DISTINCT article_id, run_id, logits FROM encoder_logits WHERE logits IS NOT NULL)
