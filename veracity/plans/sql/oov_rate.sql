-- oov_rate: reference query for DuckDB over the landed tables, registered as views by name.
WITH w AS (SELECT label, article_id, word, count(*) AS n FROM (SELECT label, article_id, unnest(CASE WHEN c = '' THEN []::VARCHAR[] ELSE string_split(c, ' ') END) AS word FROM (SELECT label, article_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS c FROM (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id))) GROUP BY ALL), v AS (SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM word_vectors WHERE len(vector) = 100 AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))), d AS (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id), per AS (SELECT label, article_id, sum(n) AS tokens, sum(CASE WHEN v.word IS NULL THEN n ELSE 0 END) AS unknown FROM w LEFT JOIN v USING (word) GROUP BY ALL), j AS (SELECT d.label, d.copies, coalesce(per.tokens, 0) AS tokens, coalesce(per.unknown, 0) AS unknown FROM d LEFT JOIN per USING (label, article_id)) SELECT label, CAST(sum(tokens * copies) AS BIGINT) AS tokens, CAST(sum(unknown * copies) AS BIGINT) AS unknown_tokens, coalesce(CAST(sum(unknown * copies) AS DOUBLE) / NULLIF(sum(tokens * copies), 0), 0.0) AS oov_rate, CAST(sum(CASE WHEN tokens = unknown THEN copies ELSE 0 END) AS BIGINT) AS empty_docs FROM j GROUP BY label
