-- mean_embedding: reference query for DuckDB over the landed tables, registered as views by name.
WITH k AS (SELECT label, article_id, n, vector FROM (SELECT label, article_id, word, count(*) AS n FROM (SELECT label, article_id, unnest(CASE WHEN c = '' THEN []::VARCHAR[] ELSE string_split(c, ' ') END) AS word FROM (SELECT label, article_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS c FROM (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id))) GROUP BY ALL) JOIN (SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM word_vectors WHERE len(vector) = 100 AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))) USING (word)), u AS (SELECT label, article_id, n, unnest(vector) AS x, unnest(range(1, 101)) AS i FROM k), s AS (SELECT label, article_id, i, sum(x * n) / sum(n) AS m FROM u GROUP BY ALL), e AS (SELECT label, article_id, list(m ORDER BY i) AS embedding FROM s GROUP BY ALL) SELECT d.article_id, coalesce(e.embedding, list_transform(range(100), lambda i: 0.0)) AS embedding FROM (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id) d LEFT JOIN e USING (label, article_id)
