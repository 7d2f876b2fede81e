-- confidence_histogram: reference query for DuckDB over the landed tables, registered as views by name.
WITH s AS (SELECT CAST(least(floor((1.0 / (1.0 + exp(-abs(margin))) - 0.5) / 0.05), 9) AS INTEGER) AS bin, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS prediction FROM (WITH d AS (SELECT request_id, text FROM (SELECT request_id, r.client_id AS client_id, r.model AS model, r.text AS text FROM (SELECT request_id, arg_min({'client_id': client_id, 'model': model, 'text': text}, received_at) AS r FROM predict_requests GROUP BY request_id))), t AS (SELECT request_id, unnest(list_concat(tok, CASE WHEN len(tok) >= 2 THEN list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]) ELSE []::VARCHAR[] END)) AS term FROM (SELECT request_id, list_filter(CASE WHEN cl = '' THEN []::VARCHAR[] ELSE string_split(cl, ' ') END, lambda w: length(w) >= 2) AS tok FROM (SELECT request_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS cl FROM d))), tc AS (SELECT request_id, term, count(*) AS tf FROM t GROUP BY ALL), m AS (SELECT feature AS term, idf, coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index >= 0), agg AS (SELECT request_id, sum(tf * idf * coef) AS dot, sqrt(sum((tf * idf) * (tf * idf))) AS norm FROM tc JOIN m USING (term) GROUP BY ALL) SELECT d.*, coalesce(agg.dot / NULLIF(agg.norm, 0), 0.0) + (SELECT coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index = -1) AS margin FROM d LEFT JOIN agg USING (request_id))), g AS (SELECT CAST(i // 2 AS INTEGER) AS bin, CAST(i % 2 AS INTEGER) AS prediction FROM range(20) t(i)) SELECT g.bin, g.prediction, count(s.bin) AS requests FROM g LEFT JOIN s ON s.bin = g.bin AND s.prediction = g.prediction GROUP BY g.bin, g.prediction
