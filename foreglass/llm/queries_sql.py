"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """WITH
usable AS (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
measured AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
  FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
  WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM measured QUALIFY rank <= 10"""

QUALITY_RULE_VERDICTS = r"""WITH
worded AS (
  SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    count(*) OVER (PARTITION BY source) AS host_documents
  FROM documents),
lines AS (
  SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
    regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
  FROM (SELECT doc_id, source, host_documents, unnest(string_split(body, chr(10))) AS line FROM worded)),
judged AS (
  SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS n,
    len(words) > 0 AND (n > 10 OR n >= 3 AND n > host_documents / 2) AS removed
  FROM lines),
by_line AS (
  SELECT doc_id, count(*) FILTER (len(words) > 0) - count(DISTINCT line) FILTER (len(words) > 0) AS n_dup_lines,
    count(*) FILTER (removed) AS n_removed_lines,
    coalesce(sum(len(words)) FILTER (removed), 0)::BIGINT AS n_removed_words,
    coalesce(sum(length(line) + 1) FILTER (NOT removed) - 1, 0)::BIGINT AS clean_chars
  FROM judged GROUP BY doc_id),
windows AS (
  SELECT doc_id, place,
    list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 2 FOLLOWING) AS run
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
repeated AS (
  SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  NOT base_failed AND (n_removed_lines = 0 OR n_words - n_removed_words >= greatest(20, 0.2::DOUBLE * n_words)) AS kept,
  n_removed_lines, n_removed_words, clean_chars
FROM worded JOIN by_line USING (doc_id)
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS n_covered FROM repeated GROUP BY doc_id) USING (doc_id)"""
