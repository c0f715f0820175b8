"""DuckDB SQL stating what the corpus reports return, over views of the named tables."""

# Unicode white space (the White_Space property) as an RE2 class.
WS = r"[\pZ\t\n\x0B\f\r\x{85}]"

# Rows whose tags are usable: non-empty tokens, equal lengths, known labels only.
_USABLE = r"""
usable AS (
  SELECT * FROM tagged_sentences
  WHERE tokens IS NOT NULL AND tags IS NOT NULL AND len(tokens) > 0 AND len(tokens) = len(tags)
    AND len(list_filter(tags, lambda x: x IS NULL OR x NOT IN ('O', 'B-PER', 'I-PER'))) = 0
)
"""

CORPUS_VALIDATION_SQL = r"""
SELECT sentence_id, reason FROM (
  SELECT sentence_id, CASE
    WHEN tokens IS NULL THEN 'null_tokens'
    WHEN tags IS NULL THEN 'null_tags'
    WHEN len(tokens) = 0 THEN 'empty'
    WHEN len(tokens) <> len(tags) THEN 'length_mismatch'
    WHEN len(list_filter(tokens, lambda t: t IS NULL OR t = '' OR regexp_matches(t, '""" + WS + r"""'))) > 0
      THEN 'bad_token'
    WHEN len(list_filter(tags, lambda x: x IS NULL OR x NOT IN ('O', 'B-PER', 'I-PER'))) > 0 THEN 'bad_tag'
  END AS reason
  FROM tagged_sentences
) WHERE reason IS NOT NULL
"""

TAG_DISTRIBUTION_SQL = "WITH " + _USABLE + r"""
, pos AS (SELECT origin, sentence_id, unnest(tags) AS tag FROM usable)
SELECT origin, tag, CAST(count(*) AS BIGINT) AS positions,
  CAST(count(DISTINCT sentence_id) AS BIGINT) AS sentences
FROM pos GROUP BY origin, tag
"""

_ENTITY_TOKENS = "WITH " + _USABLE + r"""
, pos AS (
  SELECT origin, sentence_id, tokens, tags, unnest(generate_series(1, len(tags))) AS i FROM usable
), flagged AS (
  SELECT origin, sentence_id, i, tokens[i] AS token, tags[i] AS tag,
    tags[i] = 'B-PER' OR (tags[i] = 'I-PER' AND (i = 1 OR tags[i - 1] = 'O')) AS is_start
  FROM pos
), numbered AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
              OVER (PARTITION BY sentence_id ORDER BY i) AS ent
  FROM flagged
), entities AS (
  SELECT origin, sentence_id, ent, min(i) AS first_i, count(*) AS length
  FROM numbered WHERE tag <> 'O' GROUP BY origin, sentence_id, ent
)
"""

ENTITY_SPAN_STATS_SQL = _ENTITY_TOKENS + r"""
SELECT origin, CAST(length AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS mentions,
  CAST(count(DISTINCT sentence_id) AS BIGINT) AS sentences
FROM entities GROUP BY origin, length
"""

GROUP_ENTITIES_SQL = _ENTITY_TOKENS + r"""
, offsets AS (
  SELECT sentence_id, i,
    CAST(coalesce(sum(length(token) + 1) OVER (PARTITION BY sentence_id ORDER BY i
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start_at,
    length(token) AS len
  FROM numbered
), spans AS (
  SELECT e.sentence_id, e.ent, e.first_i, e.length,
    s.start_at AS start, l.start_at + l.len AS "end"
  FROM entities e
  JOIN offsets s ON s.sentence_id = e.sentence_id AND s.i = e.first_i
  JOIN offsets l ON l.sentence_id = e.sentence_id AND l.i = e.first_i + e.length - 1
)
SELECT sp.sentence_id,
  CAST(row_number() OVER (PARTITION BY sp.sentence_id ORDER BY sp.first_i) - 1 AS INTEGER) AS mention_no,
  CAST(sp.start AS INTEGER) AS start, CAST(sp."end" AS INTEGER) AS "end",
  substring(array_to_string(u.tokens, ' '), sp.start + 1, sp."end" - sp.start) AS mention,
  CAST(sp.length AS INTEGER) AS n_tokens
FROM spans sp JOIN usable u USING (sentence_id)
"""

CORPUS_DEDUP_SQL = "WITH " + _USABLE + r"""
SELECT CAST(min(sentence_id) AS BIGINT) AS kept_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT tags) AS BIGINT) AS label_variants
FROM usable GROUP BY tokens HAVING count(*) >= 2
"""

ENCODE_LABELS_SQL = r"""
SELECT sentence_id,
  CAST(list_transform(tags, lambda t: CASE t WHEN 'O' THEN 0 WHEN 'B-PER' THEN 1 WHEN 'I-PER' THEN 2 END)
       AS INTEGER[]) AS label_ids,
  list_transform(tags, lambda t: CASE WHEN t IN ('O', 'B-PER', 'I-PER') THEN t END) AS decoded
FROM tagged_sentences
"""

TOKENIZE_WORDS_SQL = r"""
SELECT text_id,
  CASE WHEN body IS NOT NULL THEN list_filter(
    regexp_split_to_array(regexp_replace(body, '([.,])', ' \1', 'g'), '""" + WS + r"""+'),
    lambda x: x <> '') END AS tokens
FROM message_texts
"""

LEXICON_SCAN_SQL = r"""
SELECT line_no, entry FROM (
  SELECT line_no, regexp_replace(line, '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS entry FROM surnames
) WHERE entry <> ''
"""

LEXICON_EXPORT_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS line_no, nome AS value
FROM given_names WHERE nome IS NOT NULL
"""

LEXICON_BUILD_JOB_SQL = r"""
SELECT 'nome' AS lexicon, CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS idx, entry FROM (
  SELECT seq, regexp_replace(nome, '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS entry
  FROM given_names WHERE nome IS NOT NULL) WHERE entry <> ''
UNION ALL
SELECT 'sobrenome', CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT), entry FROM (
  SELECT line_no, regexp_replace(line, '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS entry
  FROM surnames) WHERE entry <> ''
"""

JSON_WRITE_SQL = "SELECT sentence_id, origin, tokens, tags FROM tagged_sentences"

LEXICON_NORMALIZE_SQL = r"""
WITH c AS (
  SELECT regexp_replace(nfc_normalize(nome), '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS s,
         ocorrencias, sexo
  FROM given_names WHERE nome IS NOT NULL
), chars AS (
  SELECT *, regexp_extract_all(s, '.', 0) AS ch FROM c WHERE s <> ''
), titled AS (
  SELECT array_to_string(list_transform(ch, lambda x, i: CASE
      WHEN regexp_full_match(x, '[\pL\pM]') AND (i = 1 OR NOT regexp_full_match(ch[i - 1], '[\pL\pM]'))
      THEN upper(x) ELSE lower(x) END), '') AS name, ocorrencias, sexo
  FROM chars
)
SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(sum(ocorrencias) AS BIGINT) AS registrations,
  coalesce(list_sort(list_distinct(list(sexo) FILTER (WHERE sexo IS NOT NULL))), []) AS sexes
FROM titled GROUP BY name
"""

_TITLE = r"""array_to_string(list_transform(ch, lambda x, i: CASE
      WHEN regexp_full_match(x, '[\pL\pM]') AND (i = 1 OR NOT regexp_full_match(ch[i - 1], '[\pL\pM]'))
      THEN upper(x) ELSE lower(x) END), '')"""

LEXICON_TAG_TEXTS_SQL = r"""
WITH raw_names AS (
  SELECT 'f' AS kind, regexp_replace(nfc_normalize(nome), '^""" + WS + "+|" + WS + r"""+$', '', 'g') AS s
  FROM given_names WHERE nome IS NOT NULL
  UNION ALL
  SELECT 's', regexp_replace(nfc_normalize(line), '^""" + WS + "+|" + WS + r"""+$', '', 'g') FROM surnames
), names AS (
  SELECT DISTINCT kind, """ + _TITLE + r""" AS token
  FROM (SELECT kind, regexp_extract_all(s, '.', 0) AS ch FROM raw_names WHERE s <> '')
), toks AS (
  SELECT text_id, list_filter(regexp_split_to_array(
      regexp_replace(nfc_normalize(body), '([.,?!])', ' \1', 'g'), '""" + WS + r"""+'), lambda x: x <> '') AS t
  FROM message_texts WHERE body IS NOT NULL
), words AS (
  SELECT text_id, CAST(i - 1 AS INTEGER) AS position, t[i] AS token
  FROM (SELECT text_id, t, unnest(generate_series(1, len(t))) AS i FROM toks WHERE len(t) > 0)
), flagged AS (
  SELECT w.*, f.token IS NOT NULL AS f, s.token IS NOT NULL AS s
  FROM words w
  LEFT JOIN (SELECT token FROM names WHERE kind = 'f') f ON f.token = w.token
  LEFT JOIN (SELECT token FROM names WHERE kind = 's') s ON s.token = w.token
), runs AS (
  SELECT *, sum(CASE WHEN s THEN 0 ELSE 1 END) OVER (PARTITION BY text_id ORDER BY position) AS run
  FROM flagged
), ext AS (
  SELECT *, s AND coalesce(max(CAST(f AS INTEGER)) OVER (PARTITION BY text_id, run ORDER BY position
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 1, false) AS is_ext
  FROM runs
), starts AS (
  SELECT *, f AND NOT is_ext AS is_start FROM ext
), numbered AS (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY text_id ORDER BY position) AS mid FROM starts
)
SELECT text_id, CAST(min(position) AS INTEGER) AS start_token, CAST(count(*) AS INTEGER) AS n_tokens,
  string_agg(token, ' ' ORDER BY position) AS mention
FROM numbered WHERE is_start OR is_ext GROUP BY text_id, mid
"""

# Entity spans as {s, e} (1-based start, exclusive end) of the list column t.
_SPAN_LIST = r"""list_transform(
    list_filter(range(1, len(t) + 1),
      lambda i: t[i] = 'B-PER' OR (t[i] = 'I-PER' AND (i = 1 OR t[i - 1] = 'O'))),
    lambda s: {'s': s, 'e': s + coalesce(nullif(list_position(
        list_transform(t[s + 1:], lambda x: x <> 'I-PER'), true), 0), len(t) - s + 1)})"""

BIO_TAG_SQL = "WITH " + _USABLE + r"""
, spans AS (
  SELECT sentence_id, tokens, """ + _SPAN_LIST.replace("t[", "tags[").replace("len(t)", "len(tags)") + r""" AS sp
  FROM usable
), all_names AS (
  SELECT sentence_id, tokens,
    list_transform(sp, lambda x: array_to_string(tokens[x.s:x.e - 1], ' ')) AS nms FROM spans
), named AS (
  SELECT sentence_id, tokens, list_filter(nms, lambda nm, i: list_position(nms, nm) = i) AS names
  FROM all_names
), tagged AS (
  SELECT sentence_id,
    list_reduce(names, lambda acc, nm:
      CASE WHEN coalesce(list_position(tokens, string_split(nm, ' ')[1]), 0) = 0 THEN acc
      ELSE list_transform(acc, lambda t, j: CASE
        WHEN j = list_position(tokens, string_split(nm, ' ')[1]) THEN 'B-PER'
        WHEN j > list_position(tokens, string_split(nm, ' ')[1])
         AND j < list_position(tokens, string_split(nm, ' ')[1]) + len(string_split(nm, ' ')) THEN 'I-PER'
        ELSE t END) END,
      list_transform(tokens, lambda x: 'O')) AS first_word,
    list_reduce(
      list_transform(list_sort(list_transform(names, lambda nm, i:
        {'nk': -len(string_split(nm, ' ')), 'i': i, 'nm': nm})), lambda r: r.nm),
      lambda acc, nm: list_reduce(range(1, len(tokens) + 1), lambda a, i:
        CASE WHEN tokens[i:i + len(string_split(nm, ' ')) - 1] = string_split(nm, ' ')
              AND len(list_filter(a[i:i + len(string_split(nm, ' ')) - 1], lambda x: x <> 'O')) = 0
        THEN list_transform(a, lambda t, j: CASE WHEN j = i THEN 'B-PER'
               WHEN j > i AND j < i + len(string_split(nm, ' ')) THEN 'I-PER' ELSE t END)
        ELSE a END, acc),
      list_transform(tokens, lambda x: 'O')) AS whole_name
  FROM named
)
SELECT sentence_id, 'first_word' AS mode, first_word AS tags FROM tagged
UNION ALL
SELECT sentence_id, 'whole_name', whole_name FROM tagged
"""
