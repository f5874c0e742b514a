"""DuckDB reference SQL for the expected results of `basketry.queries.exports`."""

from basketry.queries.common_sql import (
    BLOCK_RATINGS,
    ID_PATTERN,
    BLOCK_LINES,
    RATINGS_LOG,
    RAW_RATINGS,
    TRIMMED_LINE,
    view_ctes,
)

CONVERT_RAW_TO_BLOCKS = f"""
WITH filled AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 OR regexp_full_match(line, '[0-9]+:') AS starts
    FROM (SELECT *, {TRIMMED_LINE} AS line FROM raw_lines) WHERE line <> ''),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY file_name ORDER BY line_no)::BIGINT AS block_no FROM filled)
SELECT file_name, block_no, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS block_text
FROM numbered GROUP BY ALL"""

READ_RATING_BLOCKS = f"WITH {BLOCK_RATINGS} SELECT movie_id, user_id, rating, rated_on FROM block_ratings"

READ_RAW_RATINGS = (
    f"WITH {RAW_RATINGS} SELECT movie_id, user_id, rating, rated_on FROM raw_ratings"
)

QUARANTINE_RAW_LINES = f"""
WITH {RAW_RATINGS},
judged AS (
    SELECT *, CASE
        WHEN is_header THEN CASE WHEN movie_id IS NULL THEN 'bad_header' END
        WHEN movie_id IS NULL THEN 'no_movie'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN rating_field IS NOT NULL AND rating IS NULL THEN 'bad_rating'
        WHEN date_field IS NOT NULL AND rated_on IS NULL THEN 'bad_date'
    END AS reason FROM raw_ratings_lines)
SELECT file_name, line_no, reason, reason IN ('bad_header', 'no_movie', 'bad_user') AS dropped, line_text
FROM judged WHERE reason IS NOT NULL"""

VALIDATE_RATING_BLOCKS = f"""
WITH blocks AS (
    SELECT file_name, block_no, coalesce(list(line ORDER BY line_no) FILTER (line <> ''), []) AS lines,
        count(*) FILTER (line <> '' AND line NOT LIKE '%:' AND NOT regexp_full_match(split_part(line, ',', 1), '{ID_PATTERN}'))
            AS n_bad_users
    FROM (SELECT *, {TRIMMED_LINE} AS line FROM {BLOCK_LINES}) GROUP BY file_name, block_no)
SELECT file_name, block_no,
    CASE
        WHEN len(lines) = 0 THEN 'empty'
        WHEN NOT regexp_full_match(lines[1], '{ID_PATTERN}:') THEN 'bad_header'
        WHEN len(list_filter(lines[2:], lambda line: line LIKE '%:')) > 0 THEN 'second_header'
        WHEN len(lines) = 1 THEN 'no_ratings'
        WHEN n_bad_users > 0 THEN 'bad_user'
        ELSE 'ok'
    END AS status,
    len(lines) AS n_lines, n_bad_users
FROM blocks"""

COMBINE_RATING_SOURCES = f"""
WITH {RATINGS_LOG}, {RAW_RATINGS}, {BLOCK_RATINGS}
SELECT user_id, movie_id, count(*) FILTER (source = 1) AS n_log, count(*) FILTER (source = 2) AS n_raw,
    count(*) FILTER (source = 3) AS n_block
FROM (
    SELECT user_id, movie_id, 1 AS source FROM log
    UNION ALL SELECT user_id, movie_id, 2 FROM raw_ratings
    UNION ALL SELECT user_id, movie_id, 3 FROM block_ratings)
GROUP BY ALL"""

BLOCK_SUPPORT_GAP = f"""
WITH {BLOCK_RATINGS}, {view_ctes('block_ratings')},
blocks AS (
    SELECT movie_id, count(*) AS n_blocks, max(n_lines) AS most_lines
    FROM (SELECT movie_id, file_name, block_no, count(*) AS n_lines FROM block_ratings GROUP BY ALL) GROUP BY movie_id)
SELECT movie_id, n_blocks, most_lines / n_baskets AS block_support, n / n_baskets AS support,
    (block_support > 0.1::DOUBLE) <> (support > 0.1::DOUBLE) AS verdict_differs
FROM blocks JOIN audiences ON item = movie_id, total"""

# A block's file and position are unspecified, so this covers only the other columns of `export_rating_blocks`.
EXPORTED_RATING_LINES = """
SELECT movie_id, user_id, CASE
    WHEN rated_on IS NULL THEN user_id::TEXT
    WHEN rating BETWEEN 1 AND 5 THEN concat(user_id, ',', rating, ',', rated_on)
    ELSE concat(user_id, ',', rated_on) END AS line_text
FROM ratings WHERE regexp_full_match(concat(user_id, ' ', movie_id), '[0-9]{1,18} [0-9]{1,18}')
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_on DESC NULLS LAST, loaded_at DESC, rating DESC NULLS LAST) = 1"""
