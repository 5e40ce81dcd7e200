"""Dictionary-based named entity recognition.

A model is a stored table of names and labels, ideally built from a curated list, since only that
can distinguish types such as drug and disease. Otherwise, names can be inferred from orthographic
patterns in a corpus. Tagging ignores context, so each name has one label and unlisted names are
not detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    ifnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    stack,
    substring_index,
    translate,
    upper,
    when,
)

from topicmill.operators import bounded
from topicmill.operators.terms import drop_missing_text, term_stats
from topicmill.sources import filesystem
from topicmill.sources.scratch import cached, materialize
from topicmill.sources.sinks import write_tables

# Preserve case and internal hyphens, which text cleaning would strip from a name like IL-6.
_WORD = r"[\p{L}\p{Nd}]+(?:-[\p{L}\p{Nd}]+)*+"

# Symbols are letters followed by a number (IL-6, p53), excluding numbered items such as Fig-2.
_NUMBERED_PREFIXES = (
    "table|tab|figure|fig|eq|ref|page|part|step|day|week|year|group|type|phase|top|mid"
)
_SYMBOL = rf"\A(?!(?i:{_NUMBERED_PREFIXES})-?\p{{Nd}})\p{{L}}{{1,6}}-?\p{{Nd}}{{1,9}}\p{{L}}?\z"
_ACRONYM = r"\A\p{Lu}{3,8}\z"
# Proper names are capitalised mid-sentence: after a lowercase word and an optional comma.
_CAPITALISED = r"\p{Lu}\p{Ll}\p{L}*+(?![-\p{Nd}])"
_PROPER_NAME = rf"(?<!\S)\p{{Ll}}++,? ({_CAPITALISED}(?: {_CAPITALISED}){{0,5}})"
# A phrase followed by its acronym in parentheses.
_ACRONYM_DEFINITION = r"(?<![\p{L}-])(?:\p{L}++ ){2,6}\(\p{Lu}{2,6}(?=\))"

_ENTITY_SCHEMA = "entity STRING, label STRING"


@dataclass(frozen=True)
class EntityModel:
    """A dictionary of ``entity, label`` rows, whose longest name has ``max_words`` words."""

    names: DataFrame
    max_words: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EntityModel:
        """Load a model written by ``save_entity_model``, adding a broadcast hint if it is small."""
        manifest = filesystem.require_manifest(
            spark, folder, "max_words", "entity model"
        )
        names = spark.read.schema(_ENTITY_SCHEMA).parquet(f"{folder}/names")
        if (
            filesystem.size_in_bytes(spark, f"{folder}/names")
            <= bounded.MAX_BROADCAST_BYTES
        ):
            names = broadcast(names)
        return cls(names, manifest["max_words"])

    def tag(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys`` and ``position, entity, label`` per mention; word positions are 1-based.

        Matching is case-sensitive. Matches contained in a longer match are dropped.
        """
        position = col("index") + 1
        lengths = explode(sequence(lit(1), lit(self.max_words)))
        mentions = (
            documents.select(*keys, _words("text").alias("words"))
            .select("*", posexplode_outer("words").alias("index", "word"))
            .withColumns({"position": position, "length": lengths})
            .withColumn("last", col("index") + col("length"))
            .where(col("last") <= size("words"))
            .withColumn(
                "entity", array_join(F.slice("words", position, col("length")), " ")
            )
            .select(*keys, "position", "last", "entity")
            .join(self.names, "entity")
        )
        if self.max_words > 1:
            window = Window.partitionBy(*keys).orderBy("position", desc("last"))
            max_prev_end = F.max("last").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            mentions = mentions.withColumn("covered", ifnull(max_prev_end, lit(0)))
            mentions = mentions.where(col("last") > col("covered"))
        return mentions.select(*keys, "position", "entity", "label")


def _words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def extract_entity_names(documents: DataFrame) -> DataFrame:
    """Return ``entity, label`` for every candidate name in a corpus, with no minimum frequency.

    The label identifies the matched pattern, not the entity type: a ``symbol`` of letters and
    digits, an ``acronym``, a proper ``name`` capitalised mid-sentence, or a ``term`` defined with
    its initials. Acronyms and single-word names must use that casing in most of their occurrences,
    to avoid false positives from headings and emphasis.
    """
    with cached(drop_missing_text(documents).select("text")) as texts:
        forms = term_stats(texts.select(_words("text").alias("terms")))
        is_majority_form = 2 * col("tf") > F.sum("tf").over(
            Window.partitionBy(lower("term"))
        )
        forms = forms.select(
            col("term").alias("entity"), is_majority_form.alias("is_usual")
        )
        entity = col("entity")
        proper_names = _extract_matches(texts, _PROPER_NAME, 1).where(
            ~entity.rlike(rf"(?i)\A(?:{_NUMBERED_PREFIXES})\z")
        )
        label = (
            when(entity.rlike(_SYMBOL), "symbol")
            .when(entity.rlike(_ACRONYM) & col("is_usual"), "acronym")
            .when(col("is_proper") & ifnull("is_usual", lit(True)), "name")
        )
        candidates = forms.join(
            proper_names.withColumn("is_proper", lit(True)), "entity", "full"
        )
        names = candidates.select(entity, label.alias("label")).dropna()
        return materialize(names.union(_extract_acronym_definitions(texts)), "names")


def _extract_matches(texts: DataFrame, pattern: str, group: int) -> DataFrame:
    matches = explode_outer(regexp_extract_all("text", lit(pattern), group))
    return texts.select(matches.alias("entity")).dropna().distinct()


def _extract_acronym_definitions(texts: DataFrame) -> DataFrame:
    """Extract terms followed by their initials in parentheses, returning both term and acronym."""
    acronym = substring_index("entity", "(", -1)
    preceding_text = substring_index("entity", " (", 1)
    long_form = call_function(
        "substring_index", preceding_text, lit(" "), -length(acronym)
    )
    initials = upper(regexp_replace(long_form, r"(\S)\S* ?", "$1"))
    definitions = _extract_matches(texts, _ACRONYM_DEFINITION, 0).where(
        initials == acronym
    )
    return definitions.select(
        stack(lit(2), long_form, lit("term"), acronym, lit("acronym"))
    )


def save_entity_model(names: DataFrame, folder: str) -> None:
    """Save ``entity, label`` rows as a model, keeping the smallest label for each name."""
    normalized = names.select(
        array_join(_words("entity"), " ").alias("entity"), "label"
    ).dropna()
    deduplicated = (
        normalized.where("entity != ''")
        .groupBy("entity")
        .agg(F.min("label").alias("label"))
    )
    max_words = normalized.agg(F.max(size(split("entity", " ")))).first()[0]
    write_tables(
        {"names": deduplicated}, folder, manifest={"max_words": max_words or 1}
    )


def with_entity_terms(
    tokenized: DataFrame, mentions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append each document's mentions to ``terms`` as ``label:name``; other terms have no colon."""
    feature = concat("label", lit(":"), translate("entity", " ", "_"))
    features = mentions.groupBy(*keys).agg(collect_list(feature).alias("mentions"))
    terms = concat("terms", ifnull("mentions", array()))
    return (
        tokenized.join(features, list(keys), "left")
        .withColumn("terms", terms)
        .drop("mentions")
    )
