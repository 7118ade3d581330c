"""DuckDB reference queries for the exact results of :mod:`wordprior.plans.insight`."""

from wordprior.plans.common_sql import INCOMING_SCORES, MODEL, WORDS

CLASS_CORPUS_PROFILE = f"""
WITH {MODEL},
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_classes FROM base_pairs)
SELECT label, count(*) AS n_lines, count(DISTINCT doc_id) AS n_ids, sum(size)::BIGINT AS n_words,
       (SELECT count(*) FROM spread WHERE label = docs.label) AS n_distinct,
       (SELECT count(*) FROM spread WHERE label = docs.label AND freq = 1) AS n_rare,
       (SELECT count(*) FROM spread WHERE label = docs.label AND n_classes = 1) AS n_exclusive,
       median(size) AS median_words, max(size) AS max_words
FROM (SELECT *, len({WORDS}) AS size FROM train_docs) AS docs GROUP BY label"""

INDICATIVE_WORDS = f"""
WITH {MODEL},
pairs AS (
    SELECT *, sum(freq) OVER (PARTITION BY word) AS word_docs,
           freq * total_docs - n_docs * word_docs AS excess
    FROM base_pairs JOIN base_classes USING (label)),
candidates AS (
    SELECT label, word, freq::BIGINT AS doc_freq,
           total_docs * excess * excess
           / (n_docs * (total_docs - n_docs) * word_docs * (total_docs - word_docs)) AS chi_square
    FROM pairs WHERE excess > 0)
SELECT label, (row_number() OVER strongest)::INT AS place, word, doc_freq, chi_square
FROM candidates WINDOW strongest AS (PARTITION BY label ORDER BY round(chi_square, 6) DESC, word)
QUALIFY place <= 20"""

CLASS_SIMILARITY = f"""
WITH {MODEL},
profiles AS (
    SELECT label, count(word) AS size, sqrt(sum(freq * freq)) AS norm
    FROM base_classes LEFT JOIN base_pairs USING (label) GROUP BY label),
common AS (
    SELECT a.label AS first_label, b.label AS second_label, count(*) AS n,
           sum(a.freq * b.freq) AS dot
    FROM base_pairs AS a JOIN base_pairs AS b USING (word) GROUP BY ALL)
SELECT a.label AS label_a, b.label AS label_b, coalesce(n, 0) AS n_shared,
       n_shared / nullif(a.size + b.size - n_shared, 0) AS jaccard,
       coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM profiles AS a JOIN profiles AS b ON a.label < b.label
LEFT JOIN common ON first_label = a.label AND second_label = b.label"""

APPROX_FREQUENT_WORDS = f"""
WITH {MODEL}
SELECT label, word, n_docs::BIGINT AS n_docs, freq::BIGINT AS doc_freq
FROM base_pairs JOIN base_classes USING (label) WHERE 20 * freq >= n_docs"""

DAILY_DRIFT_REPORT = f"""
WITH {INCOMING_SCORES},
unknown AS (
    SELECT line_id, count(*) AS n FROM (SELECT line_id, unnest(tokens) AS word FROM delivered_docs)
    ANTI JOIN base_pairs USING (word) GROUP BY line_id),
dated AS (
    SELECT received_at::DATE AS day, predicted, n_tokens, coalesce(n, 0) AS n_unknown
    FROM delivered_lines JOIN deliveries USING (line_id) LEFT JOIN unknown USING (line_id)),
distances AS (
    SELECT day, sum(abs(share - prior)) / 2 AS mix_distance
    FROM (SELECT day, label, prior, avg((predicted = label)::INT) AS share
          FROM dated, base_classes GROUP BY ALL)
    GROUP BY day)
SELECT day, count(*) AS n_rows, sum(n_tokens)::BIGINT AS n_tokens,
       sum(n_unknown)::BIGINT AS n_unknown,
       sum(n_unknown) / nullif(sum(n_tokens), 0) AS unknown_share, mix_distance
FROM dated JOIN distances USING (day) GROUP BY day, mix_distance"""

_MIX_ITERATIONS = ",".join(f"""
    mix_{iteration + 1} AS MATERIALIZED (
        SELECT label, avg(weight) AS share
        FROM (SELECT label, chance * share / prior AS raw,
                     raw / sum(raw) OVER (PARTITION BY doc_id) AS weight
              FROM delivered_ranks JOIN mix_{iteration} USING (label))
        GROUP BY label)""" for iteration in range(10))

CLASS_MIX_ESTIMATION = f"""
WITH {INCOMING_SCORES}, mix_0 AS (SELECT label, prior AS share FROM base_classes), {_MIX_ITERATIONS}
SELECT label, prior, round(coalesce(share, prior), 6) AS share
FROM base_classes LEFT JOIN mix_10 USING (label)"""
