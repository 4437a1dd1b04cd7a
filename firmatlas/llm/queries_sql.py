"""DuckDB SQL reference implementations of selected corpus reports. Document ids are assumed to be unique."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS_SQL = (
    r"regexp_extract_all(coalesce({}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_ngrams_sql(table: str, key: str, width: int) -> str:
    """Build SQL that explodes ``words``, with each position (``place``) and n-gram (``run``) of up to ``width`` words."""
    return f"""
    SELECT {key}, place, word, n_words, place + {width} - 1 <= n_words AS is_whole,
           string_agg(word, ' ') OVER (
               PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
          FROM {table})"""


NEAR_COPY_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_word_ngrams_sql("split", "doc_id", 5)}) WHERE is_whole OR place = 1),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (run) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
judged AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM ({_word_ngrams_sql("split", "doc_id", 13)})),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH split AS (SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words FROM documents),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM ({_word_ngrams_sql("split", "doc_id", 5)}) WHERE is_whole
          QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT *, {_WORDS_SQL.format("regexp_replace(lower(line), '[0-9]', '0', 'g')")} AS normal
    FROM (SELECT doc_id, source, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE len(normal) > 0),
hosts AS (SELECT source, greatest(3, least(200, count(DISTINCT [text]) / 100)) AS most FROM documents GROUP BY source),
judged AS (
    SELECT lines.*, count(DISTINCT digest) OVER (PARTITION BY lines.source, normal) > most AS removed
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source),
losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (removed) AS lost_lines,
           sum(len(normal)) FILTER (removed) AS lost_words
    FROM judged GROUP BY doc_id),
figures AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(lost_lines, 0) AS n_lines_removed,
           (len(words) - coalesce(lost_words, 0))::BIGINT AS n_words_left
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words_left >= 10 AND 100 * n_words_left >= 20 * n_words AS kept,
       n_lines_removed, n_words_left
FROM figures
"""

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words
    FROM benchmark),
windows AS (
    SELECT item_id, run, least(n_words, 10) AS size
    FROM ({_word_ngrams_sql("items", "item", 10)}) JOIN items USING (item) WHERE is_whole OR place = 1),
starts AS (
    SELECT doc_id, place, size, array_to_string(string_split(run, ' ')[:size], ' ') AS run
    FROM ({_word_ngrams_sql("split", "doc_id", 10)}), (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM starts JOIN windows USING (size, run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[ \t-\r]*[^ \t-\r]+|[ \t-\r]+') AS units, len(units) AS n,
        [('0x' || substr(sha256('42:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN doc_id IS NULL OR text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT doc_id, text, n, form, coalesce(array_to_string(units[1:low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
    IF(form = 'plain', NULL, length(head)) AS prefix_chars, IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""
