"""DuckDB SQL stating what the encoding and decoding reports return.

Views: ``tagged_sentences``, ``subword_vocab`` and ``tagger_outputs``.
``PIECES`` splits each distinct word greedily: candidate pieces per (word,
start) come from a join with the vocabulary, and a recursive walk takes
the longest candidate from each position.
"""

from tripkit.plans.corpus_sql import _USABLE

PIECES = "WITH RECURSIVE " + _USABLE + r"""
, words AS (SELECT DISTINCT unnest(tokens) AS w FROM usable)
, starts AS (SELECT w, unnest(range(1, length(w) + 1)) AS st FROM words WHERE length(w) <= 100)
, spans AS (SELECT w, st, unnest(range(1, length(w) - st + 2)) AS len FROM starts)
, cand AS (
  SELECT s.w, s.st, max(s.len) AS len, arg_max(v.piece_id, s.len) AS pid
  FROM spans s JOIN subword_vocab v
    ON v.piece = CASE WHEN s.st = 1 THEN substring(s.w, s.st, s.len) ELSE '##' || substring(s.w, s.st, s.len) END
  GROUP BY s.w, s.st
)
, walk(w, pos, pieces) AS (
  SELECT w, 1, CAST([] AS INTEGER[]) FROM words WHERE length(w) <= 100
  UNION ALL
  SELECT k.w, k.pos + c.len, list_append(k.pieces, c.pid)
  FROM walk k JOIN cand c ON c.w = k.w AND c.st = k.pos
)
, unk AS (SELECT piece_id FROM subword_vocab WHERE piece = '[UNK]')
, enc AS (
  SELECT words.w,
    coalesce(max(CASE WHEN walk.pos = length(words.w) + 1 THEN walk.pieces END), [(SELECT piece_id FROM unk)]) AS pieces
  FROM words LEFT JOIN walk ON walk.w = words.w GROUP BY words.w
)
, tok AS (
  SELECT u.sentence_id, u.origin, u.tags, i - 1 AS wi, u.tokens[i] AS w
  FROM (SELECT *, unnest(range(1, len(tokens) + 1)) AS i FROM usable) u
)
, flat AS (
  SELECT sentence_id, wi, j, pieces[j] AS pid
  FROM (SELECT tok.sentence_id, tok.wi, e.pieces, unnest(range(1, len(e.pieces) + 1)) AS j
        FROM tok JOIN enc e ON e.w = tok.w)
)
, seq AS (
  SELECT sentence_id,
    list(pid ORDER BY wi, j) AS ids, list(CAST(wi AS INTEGER) ORDER BY wi, j) AS wids
  FROM flat GROUP BY sentence_id
)
, special AS (
  SELECT max(CASE WHEN piece = '[CLS]' THEN piece_id END) AS cls,
         max(CASE WHEN piece = '[SEP]' THEN piece_id END) AS sep,
         max(CASE WHEN piece = '[PAD]' THEN piece_id END) AS pad
  FROM subword_vocab
)
, encoded AS (
  SELECT u.sentence_id, u.origin, u.tags,
    list_concat([cls], s.ids[1:126], [sep]) AS core,
    list_concat([NULL::INTEGER], s.wids[1:126], [NULL::INTEGER]) AS core_w,
    pad
  FROM usable u JOIN seq s USING (sentence_id), special
)
, final AS (
  SELECT sentence_id, origin, tags,
    CAST(list_concat(core, list_transform(range(128 - len(core)), lambda x: pad)) AS INTEGER[]) AS input_ids,
    CAST(list_concat(list_transform(core, lambda x: 1), list_transform(range(128 - len(core)), lambda x: 0))
         AS INTEGER[]) AS attention_mask,
    CAST(list_concat(core_w, list_transform(range(128 - len(core)), lambda x: NULL::INTEGER)) AS INTEGER[])
      AS word_ids
  FROM encoded
)
, labelled AS (
  SELECT *, CAST(list_transform(range(1, 129), lambda p: CASE
      WHEN word_ids[p] IS NULL THEN -100
      WHEN p = 1 OR word_ids[p - 1] IS DISTINCT FROM word_ids[p]
        THEN CASE tags[word_ids[p] + 1] WHEN 'O' THEN 0 WHEN 'B-PER' THEN 1 ELSE 2 END
      ELSE CASE tags[word_ids[p] + 1] WHEN 'O' THEN 0 ELSE 2 END END) AS INTEGER[]) AS labels
  FROM final
)
"""

SUBWORD_ENCODE_SQL = PIECES + "SELECT sentence_id, input_ids, attention_mask, word_ids FROM labelled"

ALIGN_LABELS_SQL = PIECES + "SELECT sentence_id, labels FROM labelled"

SUBWORD_VOCAB_COVERAGE_SQL = PIECES + r"""
, per_sentence AS (
  SELECT t.sentence_id, t.origin, count(*) AS words,
    count_if(e.pieces = [(SELECT piece_id FROM unk)]) AS unk_words, sum(len(e.pieces)) AS pieces
  FROM tok t JOIN enc e ON e.w = t.w GROUP BY t.sentence_id, t.origin
)
SELECT origin, CAST(sum(words) AS BIGINT) AS words, CAST(sum(unk_words) AS BIGINT) AS unk_words,
  CAST(sum(pieces) AS BIGINT) AS pieces, CAST(count_if(pieces + 2 > 128) AS BIGINT) AS truncated
FROM per_sentence GROUP BY origin
"""

_PAIRS = r"""
, pairs AS (
  SELECT s.example_id, s.model_version, s.scored_at,
    list_filter(list_transform(range(1, 129), lambda p: {'l': l.labels[p],
        'p': list_position(s.scores[p], list_max(s.scores[p])) - 1}), lambda z: z.l <> -100) AS z
  FROM scored s JOIN labelled l ON l.sentence_id = s.example_id
)
, decoded AS (
  SELECT example_id, model_version, scored_at, origin,
    list_transform(z, lambda x: ['O', 'B-PER', 'I-PER'][x.l + 1]) AS true_tags,
    list_transform(z, lambda x: ['O', 'B-PER', 'I-PER'][x.p + 1]) AS pred_tags
  FROM pairs JOIN usable u ON u.sentence_id = pairs.example_id
)
"""

# Every scoring once (exact repeats collapse).
_ALL_SCORINGS = r"""
, scored AS (
  SELECT DISTINCT ON (example_id, model_version, scored_at) example_id, model_version, scored_at, scores
  FROM tagger_outputs
)
"""

# The latest scoring per example and model version.
_LATEST_SCORINGS = r"""
, scored AS (
  SELECT example_id, model_version, scored_at, scores FROM tagger_outputs
  QUALIFY row_number() OVER (PARTITION BY example_id, model_version ORDER BY scored_at DESC) = 1
)
"""

DECODE_PREDICTIONS_SQL = PIECES + _ALL_SCORINGS + _PAIRS + (
    "SELECT example_id, model_version, scored_at, true_tags, pred_tags FROM decoded"
)

# Entity spans of a tag list: starts at B-PER or at I-PER after O or at the start.
_SPANS = r"""list_transform(
    list_filter(range(1, len({t}) + 1),
      lambda i: {t}[i] = 'B-PER' OR ({t}[i] = 'I-PER' AND (i = 1 OR {t}[i - 1] = 'O'))),
    lambda s: {{'s': s, 'e': s + coalesce(nullif(list_position(
        list_transform({t}[s + 1:], lambda x: x <> 'I-PER'), true), 0), len({t}) - s + 1)}})"""

_COUNTED = r"""
, entity_spans AS (
  SELECT *, """ + _SPANS.format(t="true_tags") + " AS ts, " + _SPANS.format(t="pred_tags") + r""" AS ps
  FROM decoded
)
, counted AS (
  SELECT *, len(ts) AS n_true, len(ps) AS n_pred, len(list_intersect(ts, ps)) AS n_correct FROM entity_spans
)
"""

_METRICS = r"""
  CAST(CASE WHEN p > 0 THEN c / p ELSE 0 END AS DOUBLE) AS precision,
  CAST(CASE WHEN t > 0 THEN c / t ELSE 0 END AS DOUBLE) AS recall,
  CAST(CASE WHEN (CASE WHEN p > 0 THEN c / p ELSE 0 END) + (CASE WHEN t > 0 THEN c / t ELSE 0 END) > 0
       THEN 2 * (CASE WHEN p > 0 THEN c / p ELSE 0 END) * (CASE WHEN t > 0 THEN c / t ELSE 0 END)
            / ((CASE WHEN p > 0 THEN c / p ELSE 0 END) + (CASE WHEN t > 0 THEN c / t ELSE 0 END))
       ELSE 0 END AS DOUBLE) AS f1
"""

ENTITY_METRICS_SQL = PIECES + _ALL_SCORINGS + _PAIRS + _COUNTED + r"""
SELECT model_version, rows, CAST(t AS BIGINT) AS true_entities, CAST(p AS BIGINT) AS pred_entities,
  CAST(c AS BIGINT) AS correct, """ + _METRICS + r"""
FROM (SELECT model_version, CAST(count(*) AS BIGINT) AS rows, CAST(sum(n_true) AS DOUBLE) AS t,
             CAST(sum(n_pred) AS DOUBLE) AS p, CAST(sum(n_correct) AS DOUBLE) AS c
      FROM counted GROUP BY model_version)
"""

EVALUATE_PREDICTIONS_JOB_SQL = PIECES + _LATEST_SCORINGS + _PAIRS + _COUNTED + r"""
SELECT model_version, origin, rows, CAST(t AS BIGINT) AS true_entities, CAST(p AS BIGINT) AS pred_entities,
  CAST(c AS BIGINT) AS correct, """ + _METRICS + r"""
FROM (SELECT model_version, coalesce(origin, 'all') AS origin, CAST(count(*) AS BIGINT) AS rows,
             CAST(sum(n_true) AS DOUBLE) AS t, CAST(sum(n_pred) AS DOUBLE) AS p, CAST(sum(n_correct) AS DOUBLE) AS c
      FROM counted GROUP BY GROUPING SETS ((model_version, origin), (model_version)))
"""

MODEL_COMPARISON_SQL = PIECES + _LATEST_SCORINGS.replace(
    "FROM tagger_outputs",
    "FROM tagger_outputs WHERE model_version IN ('ner-a', 'ner-b') AND example_id IN ("
    "SELECT example_id FROM tagger_outputs WHERE model_version IN ('ner-a', 'ner-b') "
    "GROUP BY example_id HAVING count(DISTINCT model_version) = 2)",
) + _PAIRS + _COUNTED + r"""
SELECT model_version, examples, """ + _METRICS + r""", share AS exact_match_share
FROM (SELECT model_version, CAST(count(*) AS BIGINT) AS examples, CAST(sum(n_true) AS DOUBLE) AS t,
             CAST(sum(n_pred) AS DOUBLE) AS p, CAST(sum(n_correct) AS DOUBLE) AS c,
             avg(CASE WHEN true_tags = pred_tags THEN 1.0 ELSE 0.0 END) AS share
      FROM counted GROUP BY model_version)
"""
