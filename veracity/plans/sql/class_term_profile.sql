-- class_term_profile: reference query for DuckDB over the landed tables, registered as views by name.
SELECT label, CAST(rank AS INTEGER) AS rank, term, df FROM (SELECT label, term, df, row_number() OVER (PARTITION BY label ORDER BY df DESC, term) AS rank FROM (SELECT label, term, CAST(sum(copies) AS BIGINT) AS df FROM (SELECT label, article_id, copies, term, count(*) AS tf FROM (SELECT label, article_id, copies, unnest(terms) AS term FROM (SELECT label, article_id, copies, list_concat(t, CASE WHEN len(t) >= 2 THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE []::VARCHAR[] END) AS terms FROM (SELECT label, article_id, copies, list_filter(CASE WHEN c = '' THEN []::VARCHAR[] ELSE string_split(c, ' ') END, lambda w: length(w) >= 2) AS t FROM (SELECT label, article_id, copies, trim(regexp_replace(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))), 'https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '<[^>\n]*>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS c FROM (SELECT label, article_id, any_value(text) AS text, count(*) AS copies FROM (SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 0 AS label FROM fake_articles UNION ALL SELECT article_id, concat_ws(' ', coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE title END, 'nan'), coalesce(CASE WHEN text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE text END, 'nan'), coalesce(CASE WHEN subject IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE subject END, 'nan')) AS text, 1 AS label FROM real_articles) GROUP BY label, article_id))))) GROUP BY ALL) GROUP BY label, term)) WHERE rank <= 20
