-- accuracy_by_subject: reference query for DuckDB over the landed tables, registered as views by name.
SELECT subject, label, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(CASE WHEN (CASE WHEN margin > 0 THEN 1 ELSE 0 END) = label THEN copies ELSE 0 END) AS BIGINT) AS correct, sum(CASE WHEN (CASE WHEN margin > 0 THEN 1 ELSE 0 END) = label THEN copies ELSE 0 END) / sum(copies) AS accuracy FROM (WITH d AS (SELECT label, article_id, any_value(text) AS text, any_value(subject) AS subject, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label, CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END AS subject FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label, CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END AS subject FROM real_articles) GROUP BY label, article_id), t AS (SELECT label, article_id, unnest(list_concat(tok, CASE WHEN len(tok) >= 2 THEN list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]) ELSE []::VARCHAR[] END)) AS term FROM (SELECT label, article_id, list_filter(CASE WHEN cl = '' THEN []::VARCHAR[] ELSE string_split(cl, ' ') END, lambda w: length(w) >= 2) AS tok FROM (SELECT label, article_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS cl FROM d))), tc AS (SELECT label, article_id, term, count(*) AS tf FROM t GROUP BY ALL), m AS (SELECT feature AS term, idf, coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index >= 0), agg AS (SELECT label, article_id, sum(tf * idf * coef) AS dot, sqrt(sum((tf * idf) * (tf * idf))) AS norm FROM tc JOIN m USING (term) GROUP BY ALL) SELECT d.*, coalesce(agg.dot / NULLIF(agg.norm, 0), 0.0) + (SELECT coef FROM published_model WHERE model = 'tfidf_logreg' AND feature_index = -1) AS margin FROM d LEFT JOIN agg USING (label, article_id)) GROUP BY subject, label
