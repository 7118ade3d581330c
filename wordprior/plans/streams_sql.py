"""DuckDB reference queries for the final results of :mod:`wordprior.plans.streams`."""

from wordprior.plans.common_sql import (
    DELIVERIES,
    INCOMING_SCORES,
    MODEL,
    TEST_DOCS,
    TRAIN_DOCS,
    WORDS,
    model_table,
    build_scoring_sql,
    trained,
    to_utc,
)

STREAM_TRAIN_COUNTS = f"""
WITH {TRAIN_DOCS}, {model_table()} SELECT * EXCLUDE (prior) FROM model_table"""

_CLASSIFIED_CTES = f"""{INCOMING_SCORES},
classified AS (
    SELECT d.*, predicted, score FROM deliveries AS d JOIN delivered_lines USING (line_id))"""

STREAM_CLASSIFY = f"WITH {_CLASSIFIED_CTES} SELECT doc_id, received_at, predicted, score FROM classified"

STREAM_CLASS_VOLUMES = f"""
WITH {_CLASSIFIED_CTES},
timed AS (
    SELECT *, coalesce(created_at, received_at) AS happened,
           received_at > happened + INTERVAL 24 HOUR AS late
    FROM classified)
SELECT time_bucket(INTERVAL 6 HOUR, happened) AS window_start, predicted,
       sum(if(late, 0, n_copies))::BIGINT AS n_on_time, sum(if(late, n_copies, 0))::BIGINT AS n_late
FROM timed GROUP BY ALL"""

STREAM_LABEL_ACCURACY = f"""
WITH {_CLASSIFIED_CTES}
SELECT received_at::DATE AS day, count(*) AS n_pairs,
       count(*) FILTER (given.label = predicted) AS n_correct, n_correct / n_pairs AS accuracy
FROM classified JOIN (SELECT DISTINCT * FROM true_labels) AS given USING (doc_id)
WHERE given.label IS NOT NULL
  AND {to_utc("labeled_at")} BETWEEN received_at AND received_at + INTERVAL 168 HOUR
GROUP BY day"""

STREAM_UNKNOWN_WORDS = f"""
WITH {MODEL}, {DELIVERIES},
sightings AS (
    SELECT word, doc_id, min(received_at) AS seen_at
    FROM (SELECT doc_id, received_at, unnest({WORDS}) AS word FROM deliveries)
    ANTI JOIN base_pairs USING (word) GROUP BY ALL)
SELECT word, count(*) AS n_docs, min(seen_at) AS first_seen,
       list(seen_at ORDER BY seen_at)[3] AS flagged_at
FROM sightings GROUP BY word HAVING n_docs >= 3"""

STREAM_CLASSIFY_REFRESHED_MODEL = f"""
WITH {TRAIN_DOCS}, {TEST_DOCS},
history AS (
    SELECT label, text, monday
    FROM train_docs JOIN (SELECT DISTINCT week AS monday FROM test_docs) ON week < monday),
{trained("weekly", "history", model="monday")}, {build_scoring_sql("tested", "weekly", model="week")}
SELECT line_id, week AS model_week, predicted, score
FROM test_docs LEFT JOIN tested_lines USING (line_id)"""
