-- compare_models: reference query for DuckDB over the landed tables, registered as views by name.
WITH c AS (SELECT run_id, coalesce(tn0, 0) AS tn, coalesce(fp0, 0) AS fp, coalesce(fn0, 0) AS fn, coalesce(tp0, 0) AS tp FROM (SELECT model AS run_id, sum(copies) FILTER (WHERE label = 0 AND prediction = 0) AS tn0, sum(copies) FILTER (WHERE label = 0 AND prediction = 1) AS fp0, sum(copies) FILTER (WHERE label = 1 AND prediction = 0) AS fn0, sum(copies) FILTER (WHERE label = 1 AND prediction = 1) AS tp0 FROM (SELECT 'tfidf_logreg' AS model, label, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS prediction, copies FROM (WITH d AS (SELECT label, article_id, text, copies FROM (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id)), t AS (SELECT label, article_id, unnest(list_concat(tok, CASE WHEN len(tok) >= 2 THEN list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]) ELSE []::VARCHAR[] END)) AS term FROM (SELECT label, article_id, list_filter(CASE WHEN cl = '' THEN []::VARCHAR[] ELSE string_split(cl, ' ') END, lambda w: length(w) >= 2) AS tok FROM (SELECT label, article_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS cl FROM d))), tc AS (SELECT label, article_id, term, count(*) AS tf FROM t GROUP BY ALL), m AS (SELECT feature AS term, idf, coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index >= 0), agg AS (SELECT label, article_id, sum(tf * idf * coef) AS dot, sqrt(sum((tf * idf) * (tf * idf))) AS norm FROM tc JOIN m USING (term) GROUP BY ALL) SELECT d.*, coalesce(agg.dot / NULLIF(agg.norm, 0), 0.0) + (SELECT coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index = -1) AS margin FROM d LEFT JOIN agg USING (label, article_id)) UNION ALL SELECT 'glove_logreg', label, CASE WHEN margin > 0 THEN 1 ELSE 0 END, copies FROM (WITH d AS (SELECT label, article_id, text, copies FROM (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id)), w AS (SELECT label, article_id, unnest(CASE WHEN cl = '' THEN []::VARCHAR[] ELSE string_split(cl, ' ') END) AS word FROM (SELECT label, article_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS cl FROM d)), wc AS (SELECT label, article_id, word, count(*) AS n FROM w GROUP BY ALL), v AS (SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM word_vectors WHERE len(vector) = 100 AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))), cf AS (SELECT list(coef ORDER BY feature_index) AS c FROM published_model WHERE model = 'glove_logreg' AND feature_index >= 0), wm AS (SELECT word, list_sum(list_transform(range(1, 101), lambda i: vector[i] * cf.c[i])) AS wmar FROM v, cf), agg AS (SELECT label, article_id, sum(wmar * n) / sum(n) AS mm FROM wc JOIN wm USING (word) GROUP BY ALL) SELECT d.*, coalesce(agg.mm, 0.0) + (SELECT coef FROM published_model WHERE model = 'glove_logreg' AND feature_index = -1) AS margin FROM d LEFT JOIN agg USING (label, article_id)) UNION ALL SELECT l.run_id, d.label, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER), d.copies FROM (SELECT DISTINCT article_id, run_id, logits FROM encoder_logits WHERE logits IS NOT NULL) l JOIN (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id) d USING (article_id)) GROUP BY model)), r AS (SELECT run_id, 0 AS class, 'FAKE' AS class_name, coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fn, 0), 0.0) AS precision, coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0), 0.0) AS recall, coalesce(CAST(2 * tn AS DOUBLE) / NULLIF(2 * tn + fp + fn, 0), 0.0) AS f1, tn + fp AS support, tn, fp, fn, tp FROM c UNION ALL SELECT run_id, 1, 'REAL', coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0), coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0), coalesce(CAST(2 * tp AS DOUBLE) / NULLIF(2 * tp + fp + fn, 0), 0.0), fn + tp, tn, fp, fn, tp FROM c) SELECT run_id AS model, class, precision, recall, f1, CAST(support AS BIGINT) AS support, coalesce(CAST(tn + tp AS DOUBLE) / NULLIF(tn + fp + fn + tp, 0), 0.0) AS accuracy FROM r
