-- accuracy: reference query for DuckDB over the landed tables, registered as views by name.
WITH c AS (SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM (SELECT l.run_id, l.article_id, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction, a.label FROM (SELECT DISTINCT article_id, run_id, logits FROM encoder_logits WHERE logits IS NOT NULL) l JOIN (SELECT DISTINCT article_id, 0 AS label FROM fake_articles UNION SELECT DISTINCT article_id, 1 AS label FROM real_articles) a USING (article_id)) GROUP BY run_id) SELECT run_id, coalesce(CAST(tn + tp AS DOUBLE) / NULLIF(tn + fp + fn + tp, 0), 0.0) AS accuracy, tn + fp + fn + tp AS n FROM c
