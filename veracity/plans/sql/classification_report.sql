-- classification_report: reference query for DuckDB over the landed tables, registered as views by name.
WITH c AS (SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM (SELECT l.run_id, l.article_id, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction, a.label FROM (SELECT DISTINCT article_id, run_id, logits FROM encoder_logits WHERE logits IS NOT NULL) l JOIN (SELECT DISTINCT article_id, 0 AS label FROM fake_articles UNION SELECT DISTINCT article_id, 1 AS label FROM real_articles) a USING (article_id)) GROUP BY run_id), r AS (SELECT run_id, 0 AS class, 'FAKE' AS class_name, coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fn, 0), 0.0) AS precision, coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0), 0.0) AS recall, coalesce(CAST(2 * tn AS DOUBLE) / NULLIF(2 * tn + fp + fn, 0), 0.0) AS f1, tn + fp AS support, tn, fp, fn, tp FROM c UNION ALL SELECT run_id, 1, 'REAL', coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0), coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0), coalesce(CAST(2 * tp AS DOUBLE) / NULLIF(2 * tp + fp + fn, 0), 0.0), fn + tp, tn, fp, fn, tp FROM c) SELECT run_id, class, class_name, precision, recall, f1, support FROM r
