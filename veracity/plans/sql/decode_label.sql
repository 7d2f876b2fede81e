-- decode_label: reference query for DuckDB over the landed tables, registered as views by name.
SELECT post_id, label, CASE label WHEN 0 THEN 'FAKE' WHEN 1 THEN 'REAL' END AS label_name FROM (SELECT post_id, CAST(CASE WHEN CASE WHEN verdict IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE verdict END IN ('fake', 'FAKE', 'False', 'FALSE', 'false') THEN 0 WHEN CASE WHEN verdict IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE verdict END IN ('true', 'TRUE', 'True') THEN 1 WHEN regexp_matches(CASE WHEN verdict IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE verdict END, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') AND TRY_CAST(CASE WHEN verdict IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE verdict END AS DOUBLE) = 0 THEN 0 WHEN regexp_matches(CASE WHEN verdict IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE verdict END, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') AND TRY_CAST(CASE WHEN verdict IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE verdict END AS DOUBLE) = 1 THEN 1 END AS INTEGER) AS label FROM labeled_posts)
