"""Pseudonymization of personal data in a corpus with keyed, one-to-one surrogates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    make_valid_utf8,
    min_by,
    mode,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.errors import InvalidInput
from topicmill.llm import lookalikes
from topicmill.llm.frames import (
    MaterializedTable,
    group_size,
    select_id_and_text,
    skew_join,
    join_wide_rows,
    deduplicate_by_id,
)
from topicmill.llm.personal_data import GIVEN_NAME, GROUP_BY_GIVEN_NAME, find_mentions
from topicmill.sources.scratch import materialize

# Most entities get their first candidate. The rest retry with this many candidates per pass.
_ATTEMPTS_PER_PASS = 8
_MAX_ATTEMPTS = 512
_ROW_BATCH_SIZE = 256

_ENTITY_KEY = ["kind", "value"]
_MENTIONS_SCHEMA = "doc_id BIGINT, start INT, end INT, kind STRING, value STRING, gender STRING, written STRING"
_REPLACEMENT_SCHEMA = "start INT, end INT, kind STRING, replacement STRING"


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the results into a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROW_BATCH_SIZE):
                input_rows = zip(
                    *batch.slice(offset, _ROW_BATCH_SIZE).to_pydict().values()
                )
                output_rows = (row for values in input_rows for row in func(*values))
                for chunk in batched(output_rows, 16 * _ROW_BATCH_SIZE):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk))), schema=arrow_schema
                    )

    return df.mapInArrow(map_batches, schema)


def _mentions_with_byte_offsets(doc_id: int, text: str | None) -> Iterator[tuple]:
    char_offset = byte_offset = 0
    for start, end, *entity in find_mentions(text or ""):
        start_byte = byte_offset + len(text[char_offset:start].encode())
        char_offset = end
        byte_offset = start_byte + len(text[start:end].encode())
        yield doc_id, start_byte, byte_offset, *entity, text[start:end]


def _derive_corpus_key(entities: DataFrame) -> bytes:
    """Derive a key that cannot be computed without knowing every entity in the corpus."""
    digest = sha2(concat_ws(" ", *_ENTITY_KEY), 256)
    digest_parts = [
        conv(substring(digest, pos, 15), 16, 10).cast("bigint")
        for pos in (1, 17, 33, 49)
    ]
    return repr(tuple(entities.agg(*map(bit_xor, digest_parts)).first())).encode()


def assign_surrogates(entities: MaterializedTable, key: bytes) -> DataFrame:
    """Assign each distinct ``kind, value`` a unique ``surrogate`` that matches no real value.

    Colliding candidates are regenerated. Only listed given names may match a real value: they
    are permuted among themselves so that they still read as names.
    """
    is_listed_name = (col("kind") == GIVEN_NAME) & col("value").isin(
        list(GROUP_BY_GIVEN_NAME)
    )
    reserved = entities.rows.where(~is_listed_name).selectExpr(
        "kind", "value AS surrogate"
    )
    pending = entities.rows
    n_pending = entities.n_rows
    assignments = []
    for start, end in pairwise([0, *range(1, _MAX_ATTEMPTS, _ATTEMPTS_PER_PASS)]):
        assigned = MaterializedTable(
            _claim_candidates(pending, reserved, key, range(start, end)), "surrogates"
        )
        assignments.append(assigned.rows)
        if not (n_pending := n_pending - assigned.n_rows):
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.rows.select("kind", "surrogate"))
        pending = materialize(
            pending.join(assigned.for_join(), _ENTITY_KEY, "left_anti"), "pending"
        )
    raise InvalidInput(
        f"the corpus leaves no unused surrogate for {n_pending} entities"
    )


def _claim_candidates(
    pending: DataFrame, reserved: DataFrame, key: bytes, attempts: range
) -> DataFrame:
    """Pick each entity's first available candidate, resolving collisions by smallest ``value``."""

    def generate_candidates(
        kind: str, value: str, gender: str | None, n_mentions: int
    ) -> Iterator[tuple]:
        for attempt in attempts:
            yield kind, value, n_mentions, attempt, lookalikes.generate_surrogate(
                key, kind, value, gender, attempt
            )

    candidates = _flat_map(
        pending.select(*_ENTITY_KEY, "gender", "group_size"),
        generate_candidates,
        "kind STRING, value STRING, group_size BIGINT, attempt INT, surrogate STRING",
    )
    available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
    first_available = min_by("surrogate", "attempt").alias("surrogate")
    claims = available.groupBy(*_ENTITY_KEY, "group_size").agg(first_available)
    winner = F.min(struct("value", "group_size")).alias("winner")
    return (
        claims.groupBy("kind", "surrogate")
        .agg(winner)
        .select("kind", "surrogate", "winner.*")
    )


def _format_replacement(
    doc_id: int, start: int, end: int, kind: str, *mention: str
) -> list[tuple]:
    surrogate, surface_form, gender = mention
    return [
        (
            doc_id,
            start,
            end,
            kind,
            lookalikes.format_surrogate(surrogate, kind, surface_form, gender),
        )
    ]


def _apply_replacements(text_bytes: Column, edits: Column) -> Column:
    """Apply sorted replacements to a text's bytes, which are cheap to slice at any offset."""

    def build_segment(edit: Column, prev_end: Column) -> Column:
        end = coalesce(edit["start"], length(text_bytes))
        unchanged = substring(text_bytes, prev_end + 1, end - prev_end).cast("string")
        return concat(unchanged, coalesce(edit["replacement"], lit("")))

    return array_join(
        zip_with(edits, array_prepend(edits["end"], 0), build_segment), ""
    )


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, and the ``replacements`` that were applied.

    Detects e-mail and IP addresses, phone, card, IBAN and US social security numbers, secrets,
    and names that follow a title or start with a common given name. A surrogate preserves its
    entity's kind, script, gender and format, and has valid check digits. Entities map one-to-one
    to surrogates across the corpus, regardless of how each mention is written.

    The same ``key`` yields the same surrogates, barring collisions within a corpus. By default the
    key is derived from all entities in the corpus. Each replacement holds the original's ``start``
    and ``end`` as UTF-8 byte offsets, its ``kind`` and the ``replacement``. Original values are not
    returned, and the scratch tables that contain them are deleted when the application ends.

    Null and empty texts are unchanged, and long texts are scanned in full. Rows are deduplicated
    with ``deduplicate_by_id``, other columns are ignored, and empty input yields no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    mentions = materialize(
        _flat_map(docs, _mentions_with_byte_offsets, _MENTIONS_SCHEMA), "mentions"
    )
    gender = mode("gender", deterministic=True).alias("gender")
    entities = MaterializedTable(
        mentions.groupBy(*_ENTITY_KEY).agg(gender, group_size()), "entities"
    )
    mapping = MaterializedTable(
        assign_surrogates(entities, key or _derive_corpus_key(entities.rows)), "mapping"
    )

    mapped = skew_join(mentions, mapping, _ENTITY_KEY)
    unformatted = mapped.select(
        "doc_id", "start", "end", "kind", "surrogate", "written", "gender"
    )
    formatted = _flat_map(
        unformatted, _format_replacement, f"doc_id BIGINT, {_REPLACEMENT_SCHEMA}"
    )
    sorted_edits = sort_array(
        collect_list(struct("start", "end", "kind", "replacement"))
    )
    edits = MaterializedTable(
        formatted.groupBy("doc_id").agg(sorted_edits.alias("replacements")), "edits"
    )

    replacements = col("replacements")
    wrapped_bytes = array(col("text").cast("binary"))
    replaced_text = transform(
        wrapped_bytes, lambda text_bytes: _apply_replacements(text_bytes, replacements)
    )[0]
    return join_wide_rows(docs, edits, ["doc_id"], "left").select(
        "doc_id",
        when(replacements.isNull(), col("text")).otherwise(replaced_text).alias("text"),
        coalesce(replacements, array()).alias("replacements"),
    )
