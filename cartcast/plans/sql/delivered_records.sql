-- Every delivered record. Its fields are null if their quoting or their number is wrong.
WITH lines AS (
    SELECT
        * EXCLUDE (texts),
        unnest(texts) AS raw_text,
        unnest(range(1, len(texts) + 1))::INT AS line_no
    FROM (
        SELECT
            * EXCLUDE (csv_text),
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM csv_files
    )
),
split_lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
            list_transform(
                regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            )
        END AS fields
    FROM lines
)
SELECT
    r.* REPLACE (CASE WHEN len(r.fields) = len(h.fields) THEN r.fields END AS fields),
    h.fields AS header
FROM split_lines r
JOIN split_lines h ON h.file_id = r.file_id AND h.line_no = 1
WHERE r.line_no > 1 AND r.raw_text != ''
