"""Score documents against all classes at once.

Every classifier in this package is linear in a document's tokens::

    score(class) = bias + per_token * (number of tokens)
                        + per_known * (number of tokens in the vocabulary)
                        + sum over the tokens of (shared(token) + weight(token, class))

The first three terms account for the classes that have not seen a word, so weights are stored only
for the word-class pairs seen in training. All weights of a word are packed into one row. Each token
therefore needs one lookup regardless of the number of classes, and each document is aggregated
map-side to one row of sums before any shuffle.

If the model exceeds the broadcast budget, tokens missing from its broadcast head are shuffle-joined
with its tail. When there are few partial sums, they are carried through that join to avoid
tokenizing the text twice. When there are many, they would be larger than the text, so they bypass
the join and are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from wordprior.functions.arrays import explode_literals
from wordprior.functions.scores import best_slot, class_at, prediction_sort_key
from wordprior.functions.text import Tokenizer, scoring_tokens
from wordprior.operators.groups import (
    MAX_COLUMN_WIDTH,
    aggregate_arrays_elementwise,
    collect_in_slot_order,
    sum_columns,
)
from wordprior.operators.joins import (
    SkewedLookup,
    get_broadcast_budget,
    broadcast_within_budget,
    total_bytes,
)
from wordprior.workspace import materialize_with_metrics

_MAX_FREQUENCY = 2**62
# Up to this many partial sums take no more shuffle space than the row's key and count columns.
_MAX_CARRIED_SUMS = 8


class ClassArrays(NamedTuple):
    """Class metadata with one row per ``by`` group, holding a ``classes`` array sorted by label."""

    rows: DataFrame
    by: tuple[str, ...]
    width: int
    n_bytes: int

    @classmethod
    def gather(cls, classes: DataFrame, by: Sequence[str] = ()) -> ClassArrays:
        """Build and measure the arrays from a table with one row per ``by`` group and ``label``."""
        attribute_cols = [
            name for name in classes.columns if name not in (*by, "label")
        ]
        sorted_classes = sort_array(collect_list(struct("label", *attribute_cols)))
        class_arrays = classes.groupBy(*by).agg(sorted_classes.alias("classes"))
        rows, [width, n_bytes] = materialize_with_metrics(
            class_arrays, F.max(size("classes")), total_bytes(class_arrays)
        )
        return cls(rows, tuple(by), width or 0, n_bytes)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``classes`` to each row, using a salted join if the broadcast budget is exceeded."""
        spark = df.sparkSession
        if self.n_bytes > get_broadcast_budget(spark):
            n_salts = spark.sparkContext.defaultParallelism
            salted = df.withColumn("lane", pmod(F.hash(*df.columns), lit(n_salts)))
            replicated = self.rows.withColumn("lane", explode_literals(range(n_salts)))
            return salted.join(replicated, [*self.by, "lane"]).select(
                *df.columns, "classes"
            )
        if self.by:
            return df.join(broadcast(self.rows), list(self.by))
        return df.withColumn("classes", self.rows.scalar())


@dataclass(frozen=True)
class ParamGrid:
    """The ``values`` of a hyperparameter ``key``, defining classifiers that share one lookup table.

    For each word and class, the lookup stores a number, such as a count, or an array with one
    number per value. ``weight`` is a SQL template that computes a weight from that number, ``{0}``,
    and the ``key`` column; it must return 0 when the number is 0. This way each text is tokenized
    and looked up once for all classifiers. The template may also reference the class's slot,
    ``{1}``, and the document's columns.
    """

    key: str
    values: Sequence
    weight: str

    def value_at(self, index: Column) -> Column:
        """Return the parameter value at a zero-based index."""
        return get(lit(list(self.values)), index)

    @property
    def layer(self) -> Column:
        """The zero-based index of a row's ``key`` in ``values``."""
        return array_position(lit(list(self.values)), col(self.key)).cast("int") - 1


class _SentinelFeatures(NamedTuple):
    """Two reserved features that are added once per document and that no tokenizer produces.

    Their weights are each class's ``bias`` and ``per_token``. They match a document to all classes
    in the same join as its words, even if all of its words are out of vocabulary.
    """

    document: str | int
    length: str | int

    @classmethod
    def like(cls, df: DataFrame) -> _SentinelFeatures:
        is_string = isinstance(df.schema["word"].dataType, StringType)
        return cls(" document", " length") if is_string else cls(-1, -2)

    def stand_in(self, keys: Sequence[str]) -> Column:
        """Return a placeholder feature, salted by ``keys``, that is not in any model."""
        salt = pmod(F.hash(*keys), lit(2**30))
        return concat(lit(" "), salt) if isinstance(self.length, str) else -3 - salt


@dataclass(frozen=True)
class _WideLayout:
    """Layout that stores a word's ``slots`` as a bitmask and aggregates one column per class.

    ``entry`` is a SQL template for the weight of a word's ``{0}``-th class, whose slot is ``{1}``.
    """

    width: int
    entry: str

    def pack_slots(self) -> Column:
        return expr("bit_or(shiftleft(1L, slot))")

    def weight_at(self, slot: str | int) -> str:
        bit = f"shiftleft(1L, {slot})"
        weight = self.entry.format(f"bit_count(slots & ({bit} - 1))", slot)
        return f"if((slots & {bit}) != 0, {weight}, 0D)"

    def add_up(
        self,
        matches: DataFrame,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        divisor: str,
    ) -> DataFrame:
        def term_sql(slot: int) -> str:
            product = f"value * {self.weight_at(slot)}"
            return (
                f"coalesce(subtotals[{slot}], {product})"
                if "subtotals" in matches.columns
                else product
            )

        class_sums = (
            f"sum({term_sql(slot)}) / {divisor}" for slot in range(max(self.width, 1))
        )
        scores = expr(f"array({', '.join(class_sums)})")
        return matches.groupBy(*keys).agg(
            scores.alias("scores"), *sum_columns(*sum_cols)
        )


@dataclass(frozen=True)
class _LongLayout:
    """Layout that stores a word's ``slots`` as an array and aggregates one row per class."""

    width: int
    entry: str

    def pack_slots(self) -> Column:
        return sort_array(collect_list("slot"))

    def weight_at(self, slot: str | int) -> str:
        position = f"int(array_position(slots, {slot}))"
        return f"if({position} > 0, {self.entry.format(f'({position} - 1)', slot)}, 0D)"

    def add_up(
        self,
        matches: DataFrame,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        divisor: str,
    ) -> DataFrame:
        slots_sql = "slots"
        term_sql = f"value * {self.entry.format('entry', 'slot')}"
        if "subtotals" in matches.columns:
            slots_sql = (
                "coalesce(slots, transform(subtotals, (subtotal, slot) -> slot))"
            )
            term_sql = f"coalesce(subtotals[entry], {term_sql})"
        first_entry_sums = [
            expr(f"sum(if(entry > 0, 0, {name}))").alias(name) for name in sum_cols
        ]
        return (
            matches.select(
                "*", posexplode_outer(expr(slots_sql)).alias("entry", "slot")
            )
            .groupBy(*keys, "slot")
            .agg(expr(f"sum({term_sql}) / {divisor}").alias("score"), *first_entry_sums)
            .groupBy(*keys)
            .agg(
                collect_in_slot_order("score").alias("scores"), *sum_columns(*sum_cols)
            )
        )


@dataclass(frozen=True)
class Scorer:
    """Scores documents with one classifier, or with several keyed by the ``by`` columns.

    Documents must have a non-null ``text`` column. With several classifiers they also need the
    ``by`` columns, which select each document's classifier; documents that match none are dropped.
    With ``settings``, a document is scored with the value in its parameter column, or with every
    value in the grid if it has no such column.
    """

    rosters: ClassArrays
    lookup: SkewedLookup
    packing: _WideLayout | _LongLayout
    settings: ParamGrid | None
    tokenizer: Tokenizer

    @classmethod
    def build(
        cls,
        classes: DataFrame,
        weights: DataFrame,
        by: Sequence[str] = (),
        tokenizer: Tokenizer = scoring_tokens,
        settings: ParamGrid | None = None,
    ) -> Scorer:
        """Build a scorer by packing a classifier's coefficients into a lookup table.

        ``classes`` has ``label`` and any of ``bias``, ``per_token`` and ``per_known``; all its
        columns are included in the ``classes`` array of scored rows. ``weights`` has ``label``,
        ``word``, ``weight``, the pair's training count ``freq`` and optionally ``shared``. With
        ``settings``, ``classes`` has one row per label and parameter value, with a null ``bias``
        where that value's classifier cannot predict the label.
        """
        defaults = {
            name: lit(0.0)
            for name in ("bias", "per_token")
            if name not in classes.columns
        }
        model_keys = [*by, settings.key] if settings else by
        class_arrays = ClassArrays.gather(classes.withColumns(defaults), model_keys)
        class_rows = class_arrays.rows
        entry_sql = "weights[{0}]"
        weights_agg = collect_in_slot_order("weight")
        bias = col("class.bias")
        per_token = col("class.per_token")
        if settings:
            class_rows = class_rows.filter(settings.layer == 0)
            bias = lit(0.0)
            if isinstance(weights.schema["weight"].dataType, ArrayType):
                entry_sql = f"weights[{{0}} * {len(settings.values)} + layer]"
                weights_agg = flatten(weights_agg)
                bias = array_repeat(bias, len(settings.values))
            entry_sql = f"({settings.weight.format(entry_sql, '{1}')})"
            per_token = bias
        layout_cls = (
            _WideLayout if class_arrays.width <= MAX_COLUMN_WIDTH else _LongLayout
        )
        layout = layout_cls(class_arrays.width, entry_sql)

        slots = class_rows.select(*by, posexplode("classes").alias("slot", "class"))
        labels = broadcast_within_budget(
            slots.select(*by, "slot", "class.label"), class_arrays.n_bytes
        )
        document, length = map(lit, _SentinelFeatures.like(weights))
        sentinel_weights = stack(lit(2), document, bias, length, per_token)
        sentinel_rows = slots.select(
            *by, "slot", sentinel_weights.alias("word", "weight")
        )
        packed = (
            weights.join(labels, [*by, "label"])
            .unionByName(sentinel_rows, allowMissingColumns=True)
            .groupBy(*by, "word")
            .agg(
                layout.pack_slots().alias("slots"),
                weights_agg.alias("weights"),
                coalesce(F.sum("freq"), lit(_MAX_FREQUENCY)).alias("frequency"),
                *(
                    [F.max("shared").alias("shared")]
                    if "shared" in weights.columns
                    else []
                ),
            )
        )
        return cls(
            class_arrays,
            SkewedLookup.build(packed, [*by, "word"]),
            layout,
            settings,
            tokenizer,
        )

    @property
    def by(self) -> tuple[str, ...]:
        """The key columns that identify a scored row's classifier."""
        return self.rosters.by

    @property
    def n_classes(self) -> int:
        """The number of classes, or the maximum per classifier if there are several."""
        return self.packing.width

    def with_tokenizer(self, tokenizer: Tokenizer) -> Scorer:
        """Return a scorer with the same weights and a different tokenizer."""
        return replace(self, tokenizer=tokenizer)

    def score_rows(self, docs: DataFrame) -> DataFrame:
        """Score each row independently.

        The result has the columns of ``docs`` except ``text``, then ``n_copies``, ``n_tokens``,
        ``n_known``, ``classes`` and ``scores``. Identical rows are deduplicated and counted in
        ``n_copies``. Rows are keyed by content rather than by generated IDs, so task retries are
        deterministic.
        """
        passthrough_cols = [name for name in docs.columns if name != "text"]
        keys = ["text_hash_a", "text_hash_b", "n_tokens", *passthrough_cols]
        tokenized = docs.select(
            *passthrough_cols,
            xxhash64("text").alias("text_hash_a"),
            xxhash64(lit(1), "text").alias("text_hash_b"),
            self.tokenizer(col("text")).alias("tokens"),
        ).withColumn("n_tokens", size("tokens").cast("long"))

        sentinels = _SentinelFeatures.like(self.lookup.head)
        word = col("word")
        features = tokenized.select(
            *keys, explode(concat(lit(list(sentinels)), "tokens")).alias("word")
        ).withColumns(
            {
                "value": when(word == sentinels.length, col("n_tokens")).otherwise(1.0),
                "n_copies": (word == sentinels.document).cast("int"),
                "n_matches": lit(1),
            }
        )
        passthrough_cols += [name for name in self.by if name not in passthrough_cols]
        return (
            self._add_up(features, keys, ["n_copies", "n_matches"])
            .withColumn("n_known", expr(f"n_matches div n_copies - {len(sentinels)}"))
            .select(
                *passthrough_cols,
                "n_copies",
                "n_tokens",
                "n_known",
                "classes",
                self._full_scores(),
            )
        )

    def classify_rows(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`score_rows`, but return ``predicted`` and ``score`` instead of the arrays."""
        return with_prediction(self.score_rows(docs)).drop("classes", "scores")

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``classes`` and the element-wise maximum ``scores``.

        If ``docs`` has a ``label`` column, the minimum label per ``doc_id`` is kept.
        """
        keys = [*self.by, "doc_id"]
        label_cols = get_label_columns(docs)
        scored = self.score_rows(_select_existing(docs, *keys, "label", "text"))
        return self.with_classes(
            aggregate_arrays_elementwise(
                scored, keys, "scores", "max", self.n_classes, smallest=label_cols
            )
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the best ``predicted`` class and its ``score`` over all rows of each ``doc_id``.

        If ``docs`` has a ``label`` column, the minimum label per ``doc_id`` is kept.
        """
        keys = [*self.by, "doc_id"]
        label_cols = get_label_columns(docs)
        classified = self.classify_rows(_select_existing(docs, *keys, "label", "text"))
        return select_best_prediction(classified, keys, label_cols)

    def multiply(self, features: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Multiply a sparse matrix (``keys``, ``word``, ``value``) by the weights.

        The result has one row per key with ``classes`` and ``scores``, where each score is the
        class's bias plus the sum of value times weight. A row with a null word keeps its key in the
        output without contributing to the scores.
        """
        sentinel = {
            "word": _SentinelFeatures.like(features).document,
            "value": 1.0,
            "n_copies": 1,
        }
        distinct_keys = features.select(*keys).distinct()
        with_sentinels = distinct_keys.withColumns(
            {name: lit(sentinel[name]) for name in sentinel}
        ).union(features.select(*keys, "word", "value", lit(0)))
        return self._add_up(with_sentinels, keys, ["n_copies"]).drop("n_copies")

    def with_weights(self, df: DataFrame, **slot_columns: str) -> DataFrame:
        """Add a column per keyword with the weight of ``word`` at the slot in the given column.

        The weight is 0 if the class has not seen the word.
        """
        weights = {
            name: expr(self.packing.weight_at(slot_col))
            for name, slot_col in slot_columns.items()
        }
        return (
            self.lookup.join(df, "left")
            .withColumns(weights)
            .select(*df.columns, *weights)
        )

    def with_classes(self, df: DataFrame) -> DataFrame:
        """Add the ``classes`` array of each row's classifier."""
        return self.rosters.attach(df)

    def _add_up(
        self, features: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        """Aggregate ``scores`` and ``sum_cols`` per key and classifier, and add ``classes``."""
        shared_cols = ["shared"] if "shared" in self.lookup.head.columns else []
        if self.lookup.tail is not None and isinstance(
            _SentinelFeatures.like(features).length, str
        ):
            # Drop empty tokens before the shuffle: they are frequent and never match a model.
            features = features.filter(col("word") != "")
        uses_full_grid = self.settings and self.settings.key not in keys
        n_sums = self.n_classes * (len(self.settings.values) if uses_full_grid else 1)
        if self.lookup.tail is None or n_sums > _MAX_CARRIED_SUMS:
            matches = self._per_setting(self.lookup.join(features), keys)
        else:
            matches = self._matches_with_tail(features, keys, sum_cols, shared_cols)
        keys = list(dict.fromkeys([*keys, *self.by]))
        aggregated = self.packing.add_up(
            matches, keys, [*sum_cols, *shared_cols], "sum(n_copies)"
        )
        aggregated = self.with_classes(aggregated)
        if self.by:
            return aggregated.withColumn(
                "scores", F.slice("scores", 1, size("classes"))
            )
        return aggregated

    def _matches_with_tail(
        self,
        features: DataFrame,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        shared_cols: list[str],
    ) -> DataFrame:
        """Return a ``subtotals`` row for each key's head matches, plus its tail matches.

        One aggregation sums the hits and counts the misses, so texts are tokenized only once. The
        subtotals pass through the tail join under a salted placeholder feature to avoid skew.
        """
        sentinels = _SentinelFeatures.like(features)
        word = col("word")
        join_keys = list(self.lookup.keys)
        head_joined = self._per_setting(
            features.join(broadcast(self.lookup.head), join_keys, "left"), keys
        )
        partial_sums = self.packing.add_up(
            head_joined.filter(word.isNotNull()).withColumn(
                "word", when(col("slots").isNull(), word)
            ),
            list(dict.fromkeys([*keys, *self.by, "word"])),
            [*sum_cols, *shared_cols, "value"],
            divisor="1",
        )
        salted = partial_sums.withColumns(
            {
                "scores": when(word.isNull(), col("scores")),
                "word": coalesce(word, sentinels.stand_in(keys)),
            }
        ).withColumnsRenamed({"scores": "subtotals", "shared": "shared_subtotal"})
        matches = salted.join(self.lookup.tail, join_keys, "left").filter(
            col("subtotals").isNotNull() | col("slots").isNotNull()
        )
        if shared_cols:
            matches = matches.withColumn(
                "shared", expr("nvl(shared_subtotal, shared * value)")
            )
        return self._per_setting(matches, keys)

    def _per_setting(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the grid index, exploding matched rows over the grid unless ``keys`` has its key."""
        grid = self.settings
        if grid is None:
            return df
        if grid.key in keys:
            return df.withColumn("layer", grid.layer)
        grid_indices = when(
            col("slots").isNotNull(), lit(list(range(len(grid.values))))
        )
        fallback_cols = [grid.key] if grid.key in df.columns else []
        return df.withColumn("layer", explode_outer(grid_indices)).withColumn(
            grid.key, coalesce(grid.value_at(col("layer")), *fallback_cols)
        )

    def _full_scores(self) -> Column:
        """Return ``scores`` plus the terms that are only available after token aggregation."""
        terms = ["class.bias + class.per_token * n_tokens"] if self.settings else []
        if (
            "per_known"
            in self.rosters.rows.schema["classes"].dataType.elementType.names
        ):
            terms.append("class.per_known * n_known")
        if "shared" in self.lookup.head.columns:
            terms.append("coalesce(shared, 0D) / n_copies")
        scores_sql = f"zip_with(scores, classes, (score, class) -> {' + '.join(['score', *terms])})"
        return expr(scores_sql if terms else "scores").alias("scores")


def _select_existing(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*(name for name in names if name in df.columns))


def get_label_columns(docs: DataFrame) -> list[str]:
    """Return ``["label"]`` if ``docs`` has a label column, otherwise an empty list."""
    return ["label"] if "label" in docs.columns else []


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add each row's top-scoring class as ``predicted``, along with its ``score``."""
    slot = col("best_slot")
    return (
        scored.withColumn("best_slot", best_slot(col("scores")))
        .withColumns(
            {"predicted": class_at(slot)["label"], "score": get("scores", slot)}
        )
        .drop("best_slot")
    )


def select_best_prediction(
    predictions: DataFrame, by: Sequence[str], smallest: Sequence[str] = ()
) -> DataFrame:
    """Return each group's best ``predicted`` and ``score``, and the minima of ``smallest``."""
    score = col("score")
    best = F.min(when(score.isNotNull(), prediction_sort_key(col("predicted"), score)))
    return predictions.groupBy(*by).agg(
        *(F.min(name).alias(name) for name in smallest),
        best["label"].alias("predicted"),
        (-best["exact"]).alias("score"),
    )
