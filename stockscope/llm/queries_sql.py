"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _lower_ascii_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _word_ngrams_sql(count: int) -> str:
    """Build SQL for the n-gram (``run``) of up to ``count`` words at each ``start`` in ``texts``."""
    return f"""(
  SELECT doc_id, start, list(word) OVER (
    PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {count - 1} FOLLOWING) AS run
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts))"""


_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
_BARE_WORDS = rf"regexp_extract_all({_lower_ascii_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_lower_ascii_sql('text')}, '[^\x20\x09-\x0D]+')"

LINE_DEDUP = f"""
WITH lines AS (
  SELECT *, {_lower_ascii_sql(_TRIMMED_LINE)} AS key FROM (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
  sha256(coalesce(
    string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper = doc_id, true)), ''
  )) AS kept_sha256
FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents), windows AS (
  SELECT item, words AS whole, start AS item_start, size, words[start:start + size - 1] AS passage
  FROM (
    SELECT *, least(len(words), 13) AS size, unnest(range(1, len(words) - size + 2)) AS start
    FROM (
      SELECT DISTINCT coalesce(item_id::VARCHAR, '') AS item, {_BARE_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0)
), occurrences AS MATERIALIZED (
  SELECT doc_id, item, whole, start, item_start, size, start - row_number() OVER (
    PARTITION BY doc_id, item, whole, start - item_start ORDER BY start) AS stretch
  FROM (SELECT *, run[1:size] AS passage FROM {_word_ngrams_sql(13)}, (SELECT DISTINCT size FROM windows))
  JOIN windows USING (passage, size)
), longest AS (
  SELECT doc_id, count(*) + size - 1 AS longest_n_words, min(start) - 1 AS longest_start,
    item AS longest_item_id, min(item_start) - 1 AS longest_item_start
  FROM occurrences GROUP BY doc_id, item, whole, size, start - item_start, stretch
  QUALIFY row_number() OVER (PARTITION BY doc_id
    ORDER BY longest_n_words DESC, longest_start, item, longest_item_start) = 1
), verdicts AS (
  SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
  FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM occurrences
  ) USING (doc_id)
  GROUP BY doc_id, n_words
)
FROM verdicts LEFT JOIN longest USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents), held AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
    SELECT DISTINCT doc_id, run AS shingle FROM {_word_ngrams_sql(4)} WHERE len(run) = 4 OR start = 1)
), links AS MATERIALIZED (
  SELECT a.doc_id AS reached, b.doc_id AS further FROM held a JOIN held b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT doc_id, further FROM reach JOIN links USING (reached)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
  count(*) AS component_size
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id) GROUP BY doc_id, size
"""

COLLOCATIONS = rf"""
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
    SELECT coalesce(lang, 'und') AS lang,
      unnest(regexp_split_to_array({_lower_ascii_sql('text')}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents)
), counts AS (
  SELECT lang, array_to_string(words[first : first + size - 1], ' ') AS phrase, size, count(*) AS f
  FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM pieces, range(1, 6) s(size))
  GROUP BY ALL HAVING count(*) >= 100
), spans AS (
  SELECT lang, phrase, size, f, first, last,
    array_to_string(string_split(phrase, ' ')[first : last], ' ') AS part
  FROM counts, range(1, 6) a(first), range(1, 6) b(last)
  WHERE first <= last AND last <= size AND last - first + 1 < size
), parts AS (
  SELECT s.*, c.f AS part_f FROM spans s JOIN counts c ON c.lang = s.lang AND c.phrase = s.part
), cuts AS (
  SELECT lang, phrase, x.f AS a, x.part_f AS l, y.part_f AS r, n,
    (1000::HUGEINT * x.f * n // (x.part_f::HUGEINT * y.part_f))::BIGINT AS score
  FROM parts x JOIN parts y USING (lang, phrase)
  JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
  WHERE x.first = 1 AND y.first = x.last + 1 AND y.last = y.size
  QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, x.last) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM cuts c
WHERE NOT EXISTS (FROM parts p WHERE p.lang = c.lang AND p.part = c.phrase AND p.f >= c.a)
QUALIFY rank <= 2000
"""

NUMBERED_TURNS = """
SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth
FROM (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
  FROM conversations)"""


def build_trie_sql(turns_sql: str) -> str:
    """Build SQL for the trie nodes of the given ``conversations`` turns. Paths list turn hashes."""
    return f"""
WITH paths AS (
  SELECT conv_id, coalesce(path, []) AS path FROM (SELECT DISTINCT conv_id FROM conversations)
  LEFT JOIN (
    SELECT conv_id, list(md5(md5(role) || text) ORDER BY depth) AS path FROM ({turns_sql}) GROUP BY ALL
  ) USING (conv_id)
), sizes AS (
  SELECT DISTINCT md5(md5(role) || text) AS said, strlen(text) AS size FROM ({turns_sql})
), nodes AS (
  SELECT path[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
    string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(path)) AS ends
  FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths) GROUP BY 1, 2
), described AS (
  SELECT n.*, coalesce(n_children, 0) AS n_children, (n_convs - 1) * coalesce(size, 0) AS saved
  FROM nodes n LEFT JOIN sizes ON said = n.prefix[-1] LEFT JOIN (
    SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children
    FROM nodes WHERE depth > 0 GROUP BY 1
  ) USING (prefix)
), totals AS (
  SELECT prefix[:top] AS prefix, count_if(n_children = 0) AS leaves, sum(saved) AS saved
  FROM (SELECT *, unnest(range(depth + 1)) AS top FROM described) GROUP BY 1
)
SELECT n.conv_id, n.depth, p.conv_id AS parent_conv_id, n.n_convs, n_children,
  leaves::BIGINT AS n_leaves, t.saved::BIGINT AS saved_tokens,
  sha256(coalesce(n.ends, '')) AS ends_sha256
FROM described n JOIN totals t USING (prefix)
LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.prefix = n.prefix[:n.depth - 1]
"""


CONVERSATION_TRIE = build_trie_sql(NUMBERED_TURNS)
