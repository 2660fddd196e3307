"""Independent DuckDB reference queries for the exact text reports. Views use the table names."""

_TOKENS = """
tokens AS (
    SELECT line_id, generate_subscripts(parts, 1)::INT AS pos, unnest(parts) AS word
    FROM (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS parts
          FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> ''))"""

_WORDS = f"""{_TOKENS},
words AS (
    SELECT file_name, line_id, word, row_number() OVER (PARTITION BY line_id ORDER BY pos) AS place
    FROM tokens JOIN text_lines USING (line_id) WHERE word <> ''),
file_words AS (SELECT file_name, word, count(*) AS cnt FROM words GROUP BY ALL)"""

WORD_COUNTS = f"WITH {_TOKENS} SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

LINE_TOKENS = f"WITH {_TOKENS} SELECT line_id, pos, word FROM tokens"

DOCUMENT_WORD_COUNTS = r"""
WITH cut AS (
    SELECT doc_id, coalesce(lang, '') AS lang, string_split_regex(text, '\r\n|\r|\n') AS parts
    FROM documents),
lines AS (
    SELECT doc_id, lang, unnest(if(parts[-1] = '', array_pop_back(parts), parts)) AS line FROM cut),
tokens AS (
    SELECT doc_id, lang, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM lines WHERE line = '' OR rtrim(line, ' ') <> '')
SELECT lang, word, count(*) AS cnt, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY ALL"""

WORD_COUNT_MERGE = r"""
WITH texts AS (SELECT line AS text, true AS stored FROM text_lines
               UNION ALL SELECT text, false FROM documents),
words AS (SELECT stored, unnest(string_split_regex(text, '[ \r\n]')) AS word FROM texts)
SELECT word, count(*) FILTER (stored) AS old_cnt, count(*) AS cnt
FROM words WHERE word <> '' GROUP BY word"""

WORD_FREQUENCY_RANKING = f"""
WITH {_WORDS}, counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT word, cnt, row_number() OVER ranked AS pos,
       sum(cnt) OVER ranked / sum(cnt) OVER () AS coverage
FROM counts WINDOW ranked AS (ORDER BY cnt DESC, word DESC)"""

FOLDED_WORD_COUNTS = r"""
SELECT lower(spelling) AS word, count(*) AS cnt, count(DISTINCT spelling) AS n_spellings
FROM (SELECT unnest(regexp_extract_all(line, '[\pL\pM\pN]+')) AS spelling FROM text_lines)
GROUP BY ALL"""

TOP_WORDS_PER_FILE = f"""
WITH {_WORDS}
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word DESC))::INT AS pos,
       word, cnt, cnt / sum(cnt) OVER (PARTITION BY file_name) AS share
FROM file_words QUALIFY pos <= 10"""

INVERTED_INDEX = f"""
WITH {_WORDS}
SELECT word, count(*) AS n_files, sum(cnt)::BIGINT AS cnt,
       string_agg(file_name || ':' || cnt, ',' ORDER BY file_name) AS postings
FROM file_words GROUP BY word"""

WORD_TFIDF = f"""
WITH {_WORDS},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
           sum(cnt) OVER (PARTITION BY file_name) AS n_words
    FROM file_words)
SELECT file_name, word, cnt, n_files,
       cnt / n_words * ln((SELECT count(DISTINCT file_name) FROM words) / n_files) AS tfidf
FROM sized"""

NGRAM_COUNTS = f"""
WITH {_WORDS},
runs AS (
    SELECT word AS w1, lead(word) OVER line AS w2, lead(word, 2) OVER line AS w3
    FROM words WINDOW line AS (PARTITION BY line_id ORDER BY place)),
phrases AS (
    SELECT 2 AS n, w1 AS head, w2 AS tail FROM runs
    UNION ALL SELECT 3, w1 || ' ' || w2, w3 FROM runs),
counts AS (SELECT n, head, tail, count(*) AS cnt FROM phrases WHERE tail IS NOT NULL GROUP BY ALL)
SELECT head || ' ' || tail AS phrase, n, cnt, cnt / sum(cnt) OVER (PARTITION BY n, head) AS share
FROM counts"""

WORD_COOCCURRENCE = f"""
WITH {_WORDS},
wanted AS (SELECT *, unnest([1, 2, 3, 4]) AS gap FROM words)
SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b,
       count(*) AS cnt, count(*) FILTER (gap = 1) AS n_adjacent
FROM wanted a JOIN words b ON b.line_id = a.line_id AND b.place = a.place + a.gap
GROUP BY ALL"""
