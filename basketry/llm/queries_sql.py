"""DuckDB statements of what the corpus jobs return, where SQL can say it. The tests compare the two."""

BOILERPLATE_LINES = """
WITH docs AS (SELECT row_number() OVER () AS row_no, doc_id, source, text FROM documents),
lines AS (
    SELECT row_no, source, position, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM docs, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, position)
),
boilerplate AS (SELECT bare FROM lines WHERE bare != '' GROUP BY bare HAVING count(DISTINCT source) >= 5),
cleaned AS (
    SELECT row_no, count(*) AS n_lines, count(boilerplate.bare) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (boilerplate.bare IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate ON lines.bare = boilerplate.bare
    GROUP BY row_no
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM docs LEFT JOIN cleaned USING (row_no)
"""
