"""Toxicity classification by comparing how well two Zstandard dictionaries compress each window.

Toxic and ordinary text differ in only a few words, and with dictionaries trained on raw text that
signal is lost among random substring matches. Each word is therefore encoded as a fixed-width code,
which matches either fully or not at all. Each dictionary is trained on the frequent words of its
class: those common to all text, and those that the class uses far more often than the other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    pmod,
    signum,
    size,
    struct,
    xxhash64,
)

from topicmill.functions.arrays import array_sum
from topicmill.llm.dictionaries import train_dictionary
from topicmill.llm.features import FEATURE_CHUNK_BYTES, count_terms, hash_terms
from topicmill.llm.frames import (
    MaterializedTable,
    group_size,
    select_id_and_text,
    skew_join,
    join_wide_rows,
    map_text_batches,
    deduplicate_by_id,
)
from topicmill.llm.near_duplicates import group_near_duplicates
from topicmill.llm.texts import (
    NON_PUNCTUATION_MASK,
    WordBatch,
    as_lists,
    lengths_to_bounds,
    mix64,
    concat_ranges,
)
from topicmill.operators.ranking import top_per_group

WINDOW_WORDS = 32
# Per dictionary: the number of common words and the maximum number of class-specific words.
COMMON_WORDS, CLASS_WORDS = 1000, 4000
# A word is class-specific if its counts give a likelihood ratio above e ** 7 for the class using
# it 50 times as often, versus both classes using it equally often.
CLASS_LIFT, MIN_EVIDENCE = 50, 7.0
FOLDS = 4
# Candidate minimum savings, in bytes, for a window to count as toxic. Calibration selects one.
THRESHOLDS = [1, 3, 5, 8, 11, 15, 20, 30]

_CODE_BYTES, _LEVEL, _SAMPLE_BYTES = 16, 3, 256
# Zstandard stores barely compressible input uncompressed, which would hide a single known word
# among unknown ones. This prefix makes every window compressible enough.
_ZERO_PREFIX = bytes(64)
_L2_PENALTY = 0.01


def _encode_terms(terms: np.ndarray) -> bytes:
    hashes = mix64(terms.astype(np.uint64))
    return np.column_stack([hashes, mix64(hashes)]).astype("<u8").tobytes()


def _train_class_dictionary(terms: list[int]) -> bytes:
    encoded = _encode_terms(np.array(terms, np.int64))
    samples = [
        encoded[offset : offset + _SAMPLE_BYTES]
        for offset in range(0, len(encoded), _SAMPLE_BYTES)
    ]
    return train_dictionary(
        samples, 2 * len(encoded) + 1024, _LEVEL, segment_bytes=len(encoded)
    )


@dataclass(frozen=True)
class ClassDictionaries:
    """One Zstandard dictionary for each class."""

    ordinary: bytes
    toxic: bytes

    def savings(self, text: Column) -> Column:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one."""
        return map_text_batches(
            text, lambda: _WindowScorer(self), "ARRAY<INT>", FEATURE_CHUNK_BYTES
        )


class _WindowScorer:
    def __init__(self, dictionaries: ClassDictionaries) -> None:
        params = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL, min_match=7, write_dict_id=0
        )
        self._compressors = []
        for content in (dictionaries.ordinary, dictionaries.toxic):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            self._compressors.append(compressor)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, NON_PUNCTUATION_MASK)
        encoded = _encode_terms(hash_terms(words))
        n_windows = -(-np.diff(words.bounds) // WINDOW_WORDS)
        starts = np.repeat(words.bounds[:-1], n_windows) + WINDOW_WORDS * concat_ranges(
            0, n_windows
        )
        bounds = [*(starts * _CODE_BYTES).tolist(), len(encoded)]
        windows = [_ZERO_PREFIX + encoded[start:end] for start, end in pairwise(bounds)]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, windows)), np.int32)
            for compressor in self._compressors
        )
        return as_lists(ordinary_sizes - toxic_sizes, lengths_to_bounds(n_windows))


def _build_features(savings: Column, threshold: Column | int) -> list[Column]:
    """Return a flag for toxic windows and, if set, their log savings and the text's log length."""
    total_savings = array_sum(F.filter(savings, lambda saving: saving >= threshold))
    has_toxic_window = signum(total_savings)
    return [
        has_toxic_window,
        log1p(total_savings / _CODE_BYTES),
        has_toxic_window * log1p(size(savings)),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """The class dictionaries, per-window savings threshold and logistic regression coefficients."""

    dictionaries: ClassDictionaries
    threshold: int
    bias: float
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the per-window ``savings`` and a ``score``, the probability that the text is toxic.

        Uses only the text, scores all of its windows, and needs no shuffle. A null or empty text
        has no windows and scores the same as a text with no toxic windows. All rows, including
        duplicates, and all other columns are preserved.
        """
        features = _build_features(col("savings"), self.threshold)
        logit = sum(
            (x * weight for x, weight in zip(features, self.weights)), lit(self.bias)
        )
        with_savings = docs.withColumn(
            "savings", self.dictionaries.savings(col("text"))
        )
        return with_savings.withColumn("score", 1 / (1 + exp(-logit)))

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, with exactly the input columns."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.where(col("score") < 0.5).select("row.*")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on all documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Each group of confirmed near duplicates contributes to word counts once per class, so that
    repeated text cannot make its words look class-specific. The threshold and the coefficients are
    calibrated on out-of-fold scores of all labelled documents, including duplicates. All members
    of a group are assigned to the same fold.

    Null labels and ids are ignored, as are other columns. A document with both labels is toxic.
    If either class is missing, nothing can be learned and every score is 0.
    """
    examples = _join_labels(docs, labels)
    if not 0 < examples.figures["n_toxic"] < examples.n_rows:
        return ToxicityModel(
            ClassDictionaries(_train_class_dictionary([]), _train_class_dictionary([])),
            1,
            -math.inf,
            (),
        )
    with_folds = _with_folds(examples.rows)
    fold = col("fold")
    *fold_dictionaries, final_dictionaries = _train_dictionaries(
        with_folds.where("is_first")
    )
    out_of_fold = [
        with_folds.where(fold == fold_id).select(
            "toxic", dictionaries.savings(col("text")).alias("savings")
        )
        for fold_id, dictionaries in enumerate(fold_dictionaries)
    ]
    threshold, (bias, *weights) = _calibrate(reduce(DataFrame.union, out_of_fold))
    examples.discard()
    return ToxicityModel(final_dictionaries, threshold, bias, tuple(weights))


def _join_labels(docs: DataFrame, labels: DataFrame) -> MaterializedTable:
    """Return ``doc_id, text, toxic`` for every labelled document."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = MaterializedTable(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "classes"
    )
    joined = join_wide_rows(
        deduplicate_by_id(select_id_and_text(docs)), doc_labels, ["doc_id"]
    )
    return MaterializedTable(joined, "examples", n_toxic=count_if("toxic"))


def _with_folds(examples: DataFrame) -> DataFrame:
    """Add a ``fold`` per near-duplicate group, and flag its lowest id per class as ``is_first``."""
    doc_id = col("doc_id")
    group_keys = ["component_id", "toxic"]
    grouped = group_near_duplicates(examples).join(
        examples.select("doc_id", "toxic"), "doc_id"
    )
    members = MaterializedTable(grouped.select("doc_id", *group_keys), "members").rows
    first_ids = MaterializedTable(
        members.groupBy(*group_keys).agg(F.min(doc_id).alias("first"), group_size()),
        "firsts",
    )
    non_roots = skew_join(
        members.where(col("component_id") != doc_id), first_ids, group_keys
    )
    duplicates = MaterializedTable(
        non_roots.select("doc_id", "component_id", "first"), "copies"
    )
    fold = pmod(xxhash64(coalesce("component_id", doc_id)), lit(FOLDS))
    is_first = coalesce("first", doc_id) == doc_id
    joined = join_wide_rows(examples, duplicates, ["doc_id"], "left")
    return joined.select(
        *examples.columns, fold.alias("fold"), is_first.alias("is_first")
    )


def _log_likelihood_ratio(
    class_count: Column, other_count: Column, class_share: Column
) -> Column:
    lifted_share = (
        CLASS_LIFT * class_share / (CLASS_LIFT * class_share + 1 - class_share)
    )
    return class_count * log(lifted_share / class_share) + other_count * log(
        (1 - lifted_share) / (1 - class_share)
    )


def _train_dictionaries(examples: DataFrame) -> list[ClassDictionaries]:
    """Train a pair of dictionaries with each fold held out, then a final pair on all folds."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        terms = count_terms(texts)
        return as_lists(terms.features, terms.bounds)

    terms = map_text_batches(
        col("text"),
        lambda: extract_distinct_terms,
        "ARRAY<BIGINT>",
        FEATURE_CHUNK_BYTES,
    )
    doc_terms = examples.withColumn("terms", terms).withColumn("term", explode("terms"))
    is_toxic = col("toxic")
    splits = range(FOLDS + 1)
    count_exprs = {
        f"{name}_{split}": count_if(is_class & (col("fold") != split))
        for name, is_class in (("toxic", is_toxic), ("ordinary", ~is_toxic))
        for split in splits
    }
    aggregated = doc_terms.groupBy("term").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    counts = MaterializedTable(
        aggregated, "word_counts", **{name: F.sum(name) for name in count_exprs}
    )

    def classify_term(split: int) -> Column:
        names = f"toxic_{split}", f"ordinary_{split}"
        (toxic, ordinary), totals = map(col, names), [
            (counts.figures[n] or 0) + 1 for n in names
        ]
        toxic_share = lit(totals[0] / sum(totals))
        toxic_llr = _log_likelihood_ratio(toxic, ordinary, toxic_share)
        ordinary_llr = _log_likelihood_ratio(ordinary, toxic, 1 - toxic_share)
        return struct(
            lit(split), toxic_llr > ordinary_llr, greatest(toxic_llr, ordinary_llr)
        )

    term_classes = inline(array(*map(classify_term, splits))).alias(
        "part", "toxic", "evidence"
    )
    discriminative_terms = counts.rows.select("term", term_classes).where(
        col("evidence") > MIN_EVIDENCE
    )
    top_terms = top_per_group(
        discriminative_terms, ["part", "toxic"], [desc("evidence"), "term"], CLASS_WORDS
    )
    class_terms = sorted(top_terms.select("part", "toxic", "rank", "term").collect())
    frequency = col(f"toxic_{FOLDS}") + col(f"ordinary_{FOLDS}")
    common_terms = (
        counts.rows.orderBy(frequency.desc(), "term").select("term").take(COMMON_WORDS)
    )
    counts.discard()

    def build_dictionary(split: int, toxic: bool) -> bytes:
        label_by_term = {
            row.term: row.toxic for row in class_terms if row.part == split
        }
        shared_terms = [
            row.term for row in common_terms if row.term not in label_by_term
        ]
        return _train_class_dictionary(
            [term for term, label in label_by_term.items() if label == toxic]
            + shared_terms
        )

    return [
        ClassDictionaries(build_dictionary(split, False), build_dictionary(split, True))
        for split in splits
    ]


def _calibrate(scored: DataFrame) -> tuple[int, list[float]]:
    """Return the threshold whose logistic fit has the lowest loss, and the fitted coefficients.

    Documents are grouped by features rounded to one decimal, to limit what the driver collects.
    """
    candidates = scored.withColumn("threshold", explode(lit(THRESHOLDS)))
    features = [
        F.round(x, 1) for x in _build_features(col("savings"), col("threshold"))
    ]
    counts = candidates.groupBy("threshold", "toxic", *features).count()
    bins = np.array(sorted(counts.collect()), float)
    fits = {
        threshold: _fit_platt_scaling(bins[bins[:, 0] == threshold, 1:])
        for threshold in THRESHOLDS
    }
    best_threshold = min(THRESHOLDS, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1].tolist()


def _fit_platt_scaling(bins: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit Platt scaling to rows of label, features and count. Return the loss and coefficients."""
    toxic, *features, n_docs = bins.T
    n_toxic = n_docs @ toxic
    n_ordinary = n_docs @ (1 - toxic)
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    x = np.column_stack([np.ones_like(toxic), *features])
    coefficients = np.zeros(x.shape[1])

    def loss(beta: np.ndarray) -> float:
        return (
            n_docs @ (np.logaddexp(0, x @ beta) - targets * (x @ beta))
            + _L2_PENALTY * beta @ beta / 2
        )

    while True:
        probs = np.exp(-np.logaddexp(0, -x @ coefficients))
        gradient = x.T @ (n_docs * (probs - targets)) + _L2_PENALTY * coefficients
        hessian = (x.T * n_docs * probs * (1 - probs)) @ x + _L2_PENALTY * np.eye(
            x.shape[1]
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            return loss(coefficients), coefficients
