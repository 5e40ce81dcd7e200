"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams, weighted by TF-IDF. The model is trained with FTRL-Proximal (McMahan
et al., 2013) and L1/L2 regularisation, and its probabilities are calibrated by temperature scaling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)

from topicmill.llm.features import (
    FEATURE_CHUNK_BYTES,
    FeatureCounts,
    corpus_frequencies,
)
from topicmill.llm.frames import (
    WorkerSingleton,
    MaterializedTable,
    stratified_sample,
    map_text_batches,
    uniform_draw,
)
from topicmill.llm.texts import code_points, run_sums
from topicmill.operators.arrow import to_list_array
from topicmill.operators.bounded import MAX_LOCAL_CELLS, collect_bounded

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# The model has one weight per language and feature, so more languages get fewer hash bits.
MAX_FEATURE_BITS, MIN_FEATURE_BITS = 18, 10

_HASH_FACTOR = np.uint32(0x9E3779B1)
_DOCUMENTS_PER_LEARNER = 500
_TEMPERATURES = np.geomspace(1 / 32, 32, 61).tolist()


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the language classifier.

    The weights are fitted on at most ``max_docs_per_language`` documents per language. Document
    frequencies are computed from all labelled documents. The temperature is fitted on the entire
    holdout set, a ``calibration_share`` fraction of the labelled documents.
    """

    max_docs_per_language: int = 2000
    calibration_share: float = 0.1
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def count_grams(texts: pa.Array, bits: int) -> FeatureCounts:
    """Count the hashed character n-grams of each text, lowercased and space-padded at both ends."""
    space = pa.scalar(" ", texts.type)
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    row_ids = np.arange(
        len(texts), dtype=np.min_scalar_type((len(texts) << bits) | (1 << 31))
    )
    row_prefixes = np.repeat(row_ids << bits, np.diff(offsets))
    hashes = np.ones(len(codepoints), np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        last_chars = codepoints[shift:]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _HASH_FACTOR
        is_same_row = row_prefixes[: len(last_chars)] == row_prefixes[shift:]
        keys.append((row_prefixes[shift:] | (hashes >> (32 - bits)))[is_same_row])
    return FeatureCounts.of(np.concatenate(keys), bits, len(texts))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[FeatureCounts, np.ndarray]:
    """Return each text's feature counts and L2-normalised TF-IDF values."""
    ngrams = count_grams(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(ngrams.counts.astype(np.float32))) * idf[ngrams.features]
    norms = np.sqrt(run_sums(values * values, ngrams.bounds))
    return ngrams, values / np.repeat(norms, np.diff(ngrams.bounds))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with sorted ``languages``, per-feature ``idf`` and per-language ``weights``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> pa.Array:
        """Return each text's temperature-scaled logits, one per language."""
        ngrams, values = _tf_idf(texts, self.idf)
        scores = [
            run_sums(row[ngrams.features] * values, ngrams.bounds)
            for row in self.weights
        ]
        return to_list_array(np.array(scores, np.float64).T / self.temperature)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred``, and its probability as ``score``.

        Predictions use only the text, without truncation. Null texts and texts without letters get
        ``und`` and 0, as do all texts if the model has no languages. Ties are broken
        alphabetically. All rows, including duplicates, and all other columns are preserved.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        scored = docs.withColumns(
            {"lang_pred": lit(None), "score": _logits(docs, self)}
        )
        logits = col("score")
        has_letter = col("text").rlike(r"\p{L}")
        argmax = array_position(logits, array_max(logits)).cast("int")
        language = when(has_letter, element_at(lit(self.languages), argmax))
        probability = when(
            has_letter, 1 / _sum_of_exponentials(_subtract_max_logit(logits), 1)
        )
        return scored.withColumns(
            {
                "lang_pred": language.otherwise(UNDETERMINED),
                "score": probability.otherwise(0.0),
            }
        )


def _logits(docs: DataFrame, model: LanguageModel) -> Column:
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)
    return map_text_batches(
        col("text"),
        lambda: shared_model.value.logits,
        "ARRAY<DOUBLE>",
        FEATURE_CHUNK_BYTES,
    )


def _subtract_max_logit(logits: Column) -> Column:
    max_logits = array_repeat(array_max(logits), size(logits))
    return zip_with(logits, max_logits, lambda logit, max_logit: logit - max_logit)


def _sum_of_exponentials(logits: Column, temperature: Column | float) -> Column:
    return aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x / temperature))


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on ``doc_id, text, lang``. The result does not depend on partitioning.

    Rows with a null language, or with no letter in their text, are ignored, as are other columns.
    Rows are not deduplicated. Without usable rows the model has no languages.
    """
    labelled = docs.select("doc_id", "text", col("lang").cast("string"))
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    is_holdout = uniform_draw("doc_id", lit("calibration")) < settings.calibration_share
    counts_df = labelled.groupBy("lang").agg(count_if(~is_holdout), count("*"))
    counts = sorted(
        collect_bounded(counts_df, MAX_LOCAL_CELLS >> MIN_FEATURE_BITS, "languages")
    )
    if not counts:
        return LanguageModel([], np.ones(1), np.zeros((0, 1)))
    # Skip the holdout for languages that would otherwise have no training documents.
    is_holdout &= ~col("lang").isin(
        [lang for lang, n_train, _ in counts if not n_train]
    )
    sizes = {lang: n_train or n_total for lang, n_train, n_total in counts}

    bits = min(MAX_FEATURE_BITS, (MAX_LOCAL_CELLS // len(sizes)).bit_length() - 1)
    frequencies = corpus_frequencies(
        labelled, partial(count_grams, bits=bits), 1 << bits
    )
    idf = (np.log((1 + frequencies.n_docs) / (1 + frequencies.df)) + 1).astype(
        np.float32
    )
    train_docs = labelled.where(~is_holdout)
    limit = settings.max_docs_per_language
    sample = MaterializedTable(
        stratified_sample(train_docs, col("lang"), sizes, limit), "sample"
    )
    model = LanguageModel(
        list(sizes), idf, _FtrlState(list(sizes), idf, settings).fit(sample)
    )
    sample.discard()
    return replace(
        model, temperature=_calibrate_temperature(labelled.where(is_holdout), model)
    )


class _FtrlState:
    """The accumulators ``z`` and ``n`` from which FTRL derives each weight.

    In each epoch, parallel learners start from the same state and train on their own shard of the
    sample. Their updates are then averaged (iterative parameter mixing).
    """

    def __init__(
        self, languages: list[str], idf: np.ndarray, settings: LanguageSettings
    ) -> None:
        self._languages = languages
        self._idf = idf
        self._settings = settings
        self._sums = np.zeros((2, len(idf), len(languages)), np.float32)

    def fit(self, sample: MaterializedTable) -> np.ndarray:
        """Train for all epochs and return one row of weights per language."""
        n_learners = max(1, math.ceil(sample.n_rows / _DOCUMENTS_PER_LEARNER))
        for epoch in range(self._settings.epochs):
            shared_state = WorkerSingleton(sample.rows.sparkSession, lambda: self)
            shuffled = sample.rows.withColumn(
                "turn", xxhash64(lit(epoch), "doc_id", "text")
            )
            sharded = shuffled.withColumn("learner", pmod("turn", lit(n_learners)))
            deltas = _train_parallel_learners(sharded, shared_state)
            totals = deltas.groupBy("cell").agg(F.sum("z"), F.sum("n")).toArrow()
            cells, *delta_sums = (column.to_numpy() for column in totals.columns)
            self._sums.reshape(2, -1)[:, cells] += np.array(delta_sums) / n_learners
            shared_state.destroy()
        return np.ascontiguousarray(self._weights(*self._sums).T)

    def learn(self, docs: pa.Table) -> pa.Table:
        """Run one FTRL update per document and return the accumulator deltas."""
        docs = docs.sort_by([("turn", "ascending"), ("lang", "ascending")])
        z, n = accumulators = self._sums.copy()
        for batch in docs.to_batches(max_chunksize=16):
            ngrams, values = _tf_idf(batch["text"], self._idf)
            for language, (start, end) in zip(
                batch["lang"].to_pylist(), pairwise(ngrams.bounds)
            ):
                indices = ngrams.features[start:end]
                x = values[start:end]
                old_z = z.take(indices, axis=0)
                old_n = n.take(indices, axis=0)
                weights = self._weights(old_z, old_n)
                logits = x @ weights
                errors = np.exp(logits - np.logaddexp.reduce(logits))
                errors[self._languages.index(language)] -= 1
                gradient = np.outer(x, errors)
                n[indices] = new_n = old_n + gradient * gradient
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self._settings.alpha
                z[indices] = old_z + gradient - sigma * weights
        deltas = (accumulators - self._sums).reshape(2, -1)
        cells = np.flatnonzero(deltas.any(axis=0))
        return pa.table({"cell": cells, "z": deltas[0, cells], "n": deltas[1, cells]})

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights. The L1 penalty sets small weights to exactly 0."""
        settings = self._settings
        thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return thresholded / (
            (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        )


def _train_parallel_learners(sharded: DataFrame, state: WorkerSingleton) -> DataFrame:
    schema = "cell BIGINT, z FLOAT, n FLOAT"
    return sharded.groupBy("learner").applyInArrow(
        lambda docs: state.value.learn(docs), schema
    )


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the holdout set.

    As in Platt scaling, the labels are slightly smoothed so that a model with no holdout errors
    does not become overconfident. Returns 1 if the holdout set is empty.
    """
    scored = holdout.select("lang", _logits(holdout, model).alias("logits"))
    shifted = scored.withColumn("logits", _subtract_max_logit(col("logits")))
    logits = col("logits")
    temperature = col("temperature")
    label = array_position(lit(model.languages), col("lang")).cast("int")
    mean_logit = aggregate(logits, lit(0.0), lambda acc, x: acc + x) / len(
        model.languages
    )
    grid = shifted.select(
        logits,
        element_at(logits, label).alias("right"),
        mean_logit.alias("mean"),
        explode(lit(_TEMPERATURES)).alias("temperature"),
    )
    smoothing = 1 / (count("*") + 2)
    target_logit = (1 - smoothing) * avg("right") + smoothing * avg("mean")
    loss = (
        avg(log(_sum_of_exponentials(logits, temperature))) - target_logit / temperature
    )
    losses = grid.groupBy("temperature").agg(loss.alias("loss")).collect()
    return min(((row.loss, row.temperature) for row in losses), default=(0, 1.0))[1]
