"""A quality classifier whose verdict on a document also weighs the site that it comes from.

For each flaw, a logistic model turns a text into evidence. That evidence is then combined with how
common the flaw is under the document's path and host. Both rates are empirical Bayes estimates:
a path is shrunk toward its host and a host toward the corpus, by as much as the spread between
paths and between hosts warrants.

A text's terms are its hashed words and the n-grams within them. Every term of the examples has a
weight, the posterior chance that it marks the flaw, so a rare term counts for little but not for nothing.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duecast.functions.columns import ColumnLike, as_column, seeded_hash
from duecast.llm.rows import (
    pack_columns,
    with_pushdown_barrier,
    flat_map_rows,
    unpack_columns,
)
from duecast.llm.scratch import Scratch, skew_aware_join, sparse_left_join, keep
from duecast.llm.shingles import GOLDEN
from duecast.llm.text import coalesce_text, text_key

# The kinds of bytes whose shares describe a text's shape.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in kind for kind in BYTE_CLASSES] for byte in range(256)], dtype=float
)
NUM_SHAPE_FEATURES = len(BYTE_CLASSES) + 4
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Words are hashed to the lower half of the terms, and their n-grams to the upper half.
HASH_BITS = 21
TERM_SPACE_SIZE = 2 << HASH_BITS
TERM_CHUNK_SIZE = 2**16
NGRAM_BYTES = 7
# Before any label is seen: the share of terms that mark a flaw, and how often a marker brings it about.
MARKER_SHARE, MARKER_STRENGTH = 0.001, 0.9
RIDGE_PENALTY = 0.3
MAX_NEWTON_STEPS = 50
MIN_RATE = 1e-6
MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH = 1.0, 1e9


@dataclass(frozen=True)
class SparseTermTable:
    """A number per term, kept as a bit for each term that is ``present`` and the ``values`` of those, in order.

    All other terms have zero. The full array is only made by the first lookup, which is a task's, and never sent.
    """

    present: np.ndarray
    values: np.ndarray

    def __getitem__(self, terms: np.ndarray) -> np.ndarray:
        return self._full[terms]

    def __reduce__(self) -> tuple:
        return SparseTermTable, (self.present, self.values)

    @cached_property
    def _full(self) -> np.ndarray:
        full = np.zeros(TERM_SPACE_SIZE, self.values.dtype)
        full[np.flatnonzero(np.unpackbits(self.present).view(bool))] = self.values
        return full


@dataclass(frozen=True)
class DefectModel:
    """A logistic model over a text's shape and the pooled weights of its terms."""

    shape_weights: np.ndarray
    term_weights: SparseTermTable | np.ndarray
    pooled_weights: np.ndarray
    intercept: float
    labelled_rate: float

    def log_odds(self, shape: np.ndarray, terms: np.ndarray) -> float:
        return (
            self.intercept
            + shape @ self.shape_weights
            + pool(terms, self.term_weights[terms]) @ self.pooled_weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """One model per flaw. It is None for a flaw that the labels do not show both present and absent."""

    models: Mapping[str, DefectModel | None]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        flaws: Mapping[str, Column],
        id_column: str = "doc_id",
        text: str = "text",
        max_examples: int = 10_000,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Learn each of ``flaws``, a condition on ``labels`` that is null where it is unknown.

        The models are fitted on a seeded sample of at most ``max_examples`` labelled ids, with all
        their words, hashed. That bounds what is broadcast and what is collected. Equal
        texts count once, and an id or a text that has conflicting labels counts as flawed.
        """
        names = [f"flaw{number}" for number in range(len(flaws))]
        any_flawed = [F.max(name).alias(name) for name in names]
        chosen = (
            labels.select(as_column(id_column), *flaws.values())
            .toDF("id", *names)
            .groupBy("id")
            .agg(*any_flawed)
            .orderBy(seeded_hash(seed, "quality", "id"))
            .limit(max_examples)
        )
        texts = documents.select(
            as_column(id_column).alias("id"), coalesce_text(text).alias("text")
        )
        by_id = (
            texts.join(F.broadcast(chosen), "id")
            .groupBy("id")
            .agg(F.max("text").alias("text"), *any_flawed)
        )
        with Scratch(documents.sparkSession) as scratch:
            examples = scratch.store(
                flat_map_rows(
                    by_id.groupBy("text").agg(F.array(*any_flawed)),
                    _featurize_example,
                    "shape array<double>, terms array<int>, flawed array<boolean>",
                )
            )
            fitted = [
                _fit_defect_model(examples, number) for number in range(len(flaws))
            ]
        return cls(dict(zip(flaws, fitted)))

    def classify(
        self,
        documents: DataFrame,
        host: ColumnLike,
        path: ColumnLike,
        text: str = "text",
    ) -> DataFrame:
        """Add ``<flaw>_prior``, ``<flaw>_probability`` and ``kept``, which no flaw above one half allows.

        The prior is the flaw's rate among the other documents of the same ``host`` and ``path``,
        estimated over the whole table. ``urls.host`` and ``urls.section`` take both from an address.

        A null host or path is a site like any other, and a null text is the empty one. Long texts
        are read in full. Repeated rows get the same verdict, and exactly one half is kept. A flaw
        without a model has null results and rejects nothing. An empty table stays empty. The
        results replace input columns of the same names.
        """
        return unpack_columns(
            *self._judge(
                pack_columns(
                    documents, site=_site_key(host, path), log_odds=self._evidence(text)
                )
            )
        )

    def drop_rejected(
        self,
        documents: DataFrame,
        host: ColumnLike,
        path: ColumnLike,
        text: str = "text",
    ) -> DataFrame:
        """The rows that ``classify`` keeps, unchanged. No text is stored, and hardly a kept one is shuffled."""
        keys = {"site": _site_key(host, path), "text_key": text_key(text)}
        judged, results = self._judge(
            pack_columns(documents, **keys, log_odds=self._evidence(text)).drop("row")
        )
        rejected = keep(judged.filter(~results["kept"]).groupBy(*keys).count())
        return unpack_columns(
            sparse_left_join(
                pack_columns(documents, **keys), rejected, list(keys)
            ).filter("count IS NULL")
        )

    def _evidence(self, text: str) -> Column:
        return with_pushdown_barrier(
            _predict_log_odds(list(filter(None, self.models.values())), text)
        )

    def _judge(self, rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Rows of ``site`` and ``log_odds`` with their site's posteriors, and the results as columns over them."""
        models = {name: model for name, model in self.models.items() if model}
        unknown = F.lit(None).cast("double")
        results = {
            f"{name}_{part}": unknown
            for name in self.models
            for part in ("prior", "probability")
        }
        if models:
            # Weighing a text costs far more than storing it, and both the sites and the verdicts need the result.
            rows = keep(rows)
            rows = skew_aware_join(
                rows, _compute_site_posteriors(rows, len(models)), ["site"], how="left"
            )
        for number, (name, model) in enumerate(models.items()):
            own = F.col("log_odds")[number]
            posterior = F.col("posteriors")[number]
            prior = _clip_rate(
                (posterior.flawed - _sigmoid(own)) / (posterior.total - 1)
            )
            evidence = own - _logit(F.lit(model.labelled_rate))
            results |= {
                f"{name}_prior": prior,
                f"{name}_probability": _sigmoid(evidence + _logit(prior)),
            }
        kept = reduce(
            and_,
            [results[f"{name}_probability"] <= 0.5 for name in models],
            F.lit(True),
        )
        return rows, results | {"kept": kept}


def _site_key(host: ColumnLike, path: ColumnLike) -> Column:
    return F.struct(
        as_column(host).cast("string").alias("host"),
        as_column(path).cast("string").alias("path"),
    )


def featurize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's shape features and the distinct terms of its lower-cased words, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = text.lower().encode().translate(PUNCTUATION_TO_SPACE).split()
    vocabulary = set(found)
    shares = np.sqrt(
        np.bincount(data, minlength=256) @ BYTE_CLASS_MATRIX / max(len(data), 1)
    )
    sizes = np.log1p([len(data), len(found), len(vocabulary)])
    return np.concatenate(
        [shares, sizes, [len(vocabulary) / max(len(found), 1)]]
    ), _hash_terms(vocabulary)


def pool(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The total and the highest of the terms' weights, for words and for n-grams."""
    parts = np.split(
        weights.astype(float), [np.searchsorted(terms, TERM_SPACE_SIZE // 2)]
    )
    return np.concatenate(
        [
            np.log1p([part.sum() for part in parts]),
            np.sqrt([part.max(initial=0) for part in parts]),
        ]
    )


def _hash_terms(vocabulary: set[bytes]) -> np.ndarray:
    """An n-gram may begin or end with the space beside its word, but never spans two words."""
    words = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    data = np.frombuffer(b" ".join([b"", *vocabulary, b""]), np.uint8)
    count = max(len(data) - NGRAM_BYTES + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    in_word = np.ones(count, bool)
    for step in range(NGRAM_BYTES):
        ngrams = ngrams << 8 | data[step : step + count]
    for step in range(1, NGRAM_BYTES - 1):
        in_word &= data[step : step + count] != ord(" ")
    terms = (
        np.concatenate([words, ngrams[in_word] * GOLDEN]) >> (64 - HASH_BITS)
    ).astype(np.int32)
    terms[len(words) :] += TERM_SPACE_SIZE // 2
    terms.sort()
    return np.concatenate([terms[:1], terms[1:][terms[1:] != terms[:-1]]])


def _featurize_example(text: str, flawed: list[bool | None]) -> Iterator[tuple]:
    yield *featurize_text(text), flawed


def _predict_log_odds(models: Sequence[DefectModel], text: str) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        described = (featurize_text(value.as_py()) for value in texts)
        return pa.array(
            [[model.log_odds(*parts) for model in models] for parts in described],
            pa.list_(pa.float64()),
        )

    return F.arrow_udf(apply, "array<double>")(coalesce_text(text))


def _fit_defect_model(examples: DataFrame, number: int) -> DefectModel | None:
    known = examples.withColumn("flawed", F.col("flawed")[number]).dropna(
        subset="flawed"
    )
    total, flawed = known.agg(F.count("*"), F.count_if("flawed")).first()
    if not 0 < flawed < total:
        return None
    rate = flawed / total
    hits, seen = _count_terms(known, total)

    def encode(shape: list[float], terms: np.ndarray, is_flawed: bool):
        # An example is left out of its own counts, or its rare terms would give its label away.
        pooled = pool(
            terms,
            _estimate_marker_probabilities(
                hits[terms] - is_flawed, seen[terms] - 1, rate
            ),
        )
        yield np.concatenate([shape, pooled]), is_flawed

    features, outcomes = zip(
        *sorted(
            flat_map_rows(
                known, encode, "features array<double>, flawed boolean"
            ).collect()
        )
    )
    mean = np.mean(features, axis=0)
    spread = np.std(features, axis=0) + 0.01
    fitted = _fit_logistic(
        np.column_stack([(features - mean) / spread, np.ones(total)]),
        np.array(outcomes),
    )
    weights = fitted[:-1] / spread
    term_weights = _compute_term_weights(hits, seen, rate)
    intercept = fitted[-1] - mean @ weights
    return DefectModel(
        weights[:NUM_SHAPE_FEATURES],
        term_weights,
        weights[NUM_SHAPE_FEATURES:],
        intercept,
        rate,
    )


def _count_terms(
    examples: DataFrame, total: int
) -> tuple[SparseTermTable, SparseTermTable]:
    """For every term, how many flawed examples hold it, and how many of all ``total`` examples."""
    kind, dtype = (
        ("short", np.int16) if total <= np.iinfo(np.int16).max else ("int", np.int32)
    )
    counts = F.count_if("flawed").cast(kind).alias("hits"), F.count("*").cast(
        kind
    ).alias("seen")
    terms = examples.select(F.explode("terms").alias("term"), "flawed")
    batches = terms.groupBy("term").agg(*counts).toArrow().to_batches()
    present = np.zeros(TERM_SPACE_SIZE, bool)
    for batch in batches:
        present[batch["term"].to_numpy()] = True

    def table(name: str) -> SparseTermTable:
        full = np.zeros(TERM_SPACE_SIZE, dtype)
        for batch in batches:
            full[batch["term"].to_numpy()] = batch[name].to_numpy()
        return SparseTermTable(np.packbits(present), full[present])

    return table("hits"), table("seen")


def _compute_term_weights(
    hits: SparseTermTable, seen: SparseTermTable, rate: float
) -> SparseTermTable:
    """The marker chances of the examples' terms, worked out in steps so that the arrays in between stay small."""
    weights = np.empty(len(seen.values), np.float32)
    for start in range(0, len(weights), TERM_CHUNK_SIZE):
        step = slice(start, start + TERM_CHUNK_SIZE)
        weights[step] = _estimate_marker_probabilities(
            hits.values[step], seen.values[step], rate
        )
    return SparseTermTable(seen.present, weights)


def _estimate_marker_probabilities(
    hits: np.ndarray, seen: np.ndarray, rate: float
) -> np.ndarray:
    """The chance that a term marks the flaw, if ``hits`` of the ``seen`` examples with it are flawed."""
    per_hit = np.log1p(MARKER_STRENGTH * (1 - rate) / rate)
    per_miss = np.log1p(-MARKER_STRENGTH)
    log_odds = (
        np.log(MARKER_SHARE / (1 - MARKER_SHARE))
        + hits * per_hit
        + (seen - hits) * per_miss
    )
    return (seen > 0) * (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(features: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method, halving any step that would raise the loss."""

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (
            np.sum(np.logaddexp(0, log_odds) - outcomes * log_odds)
            + RIDGE_PENALTY / 2 * candidate @ candidate
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        chances = (1 + np.tanh(features @ weights / 2)) / 2
        scaled = features * np.sqrt(chances * (1 - chances))[:, None]
        gradient = features.T @ (chances - outcomes) + RIDGE_PENALTY * weights
        step = np.linalg.solve(
            scaled.T @ scaled + RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _compute_site_posteriors(rows: DataFrame, flaws: int) -> DataFrame:
    """Per ``site`` and flaw, the Beta posterior of the flaw's rate as ``flawed`` out of ``total``."""
    chances = [_sigmoid(F.col("log_odds")[number]) for number in range(flaws)]
    sums = [f"sum{number}" for number in range(flaws)]
    squares = [f"squares{number}" for number in range(flaws)]
    # Decimal sums do not depend on the order of the rows.
    totals = [
        F.sum(value.cast("decimal(10,9)")).cast("double")
        for value in (*chances, *[p * p for p in chances])
    ]
    with Scratch(rows.sparkSession) as scratch:
        sites = scratch.store(
            rows.groupBy("site")
            .agg(F.count("*"), *totals)
            .toDF("site", "count", *sums, *squares)
            .withColumn("host", F.struct("site.host"))
        )
        merged = [F.sum(name).alias(name) for name in ("count", *sums, *squares)]
        hosts = scratch.store(
            sites.groupBy("host").agg(
                F.count("*").alias("count"), F.struct(*merged).alias("above")
            )
        )
        nested = skew_aware_join(
            sites.select("site", "host", F.struct("*").alias("own")),
            hosts,
            ["host"],
            ["site"],
        )
        corpus = sites.agg(*merged).first()
        own, above = F.col("own"), F.col("above")
        rates = [F.lit((corpus[name] or 0.0) / (corpus["count"] or 1)) for name in sums]
        host_strengths = _estimate_prior_strengths(hosts, above, rates, sums, squares)
        path_strengths = _estimate_prior_strengths(
            nested, own, [above[name] / above["count"] for name in sums], sums, squares
        )

        def posterior(
            name: str, rate: Column, host_strength: float, path_strength: float
        ) -> Column:
            # The host speaks through its other paths only, so that no document counts twice.
            elsewhere = above["count"] - own["count"]
            host_rate = (above[name] - own[name] + host_strength * rate) / (
                elsewhere + host_strength
            )
            flawed = own[name] + path_strength * host_rate
            total = own["count"] + path_strength
            return F.struct(flawed.alias("flawed"), total.alias("total"))

        posteriors = F.array(
            *map(posterior, sums, rates, host_strengths, path_strengths)
        )
        return keep(
            nested.select(
                "site", own["count"].alias("count"), posteriors.alias("posteriors")
            )
        )


def _estimate_prior_strengths(
    groups: DataFrame,
    totals: Column,
    parent_rates: Sequence[Column],
    sums: Sequence[str],
    squares: Sequence[str],
) -> list[float]:
    """Per flaw, as how many documents the parent's rate counts, by the method of moments.

    Under a Beta prior of strength s, two documents of one group have the correlation 1 / (s + 1).
    Each group weighs as much as its documents, not their pairs, so that a huge one cannot decide.
    """
    size = totals["count"]

    def correlation(rate: Column, total: str, square: str) -> Column:
        deviation = totals[total] - size * rate
        squared = totals[square] - 2 * rate * totals[total] + size * rate * rate
        return F.try_divide(
            F.sum((deviation * deviation - squared) / (size - 1)), F.sum(squared)
        )

    found = (
        groups.filter(size > 1)
        .agg(*map(correlation, parent_rates, sums, squares))
        .first()
    )
    return [
        max(1 / max(value or 0, 1 / MAX_PRIOR_STRENGTH) - 1, MIN_PRIOR_STRENGTH)
        for value in found
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))
