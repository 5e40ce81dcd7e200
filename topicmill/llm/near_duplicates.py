"""Near-duplicate clustering with MinHash LSH, exact verification and connected components.

Buckets are never exploded into pairs or truncated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A bucket's shortest member is its centre. Buckets with the same centre are merged into a
   neighbourhood, so a cluster that collides in many bands is compared only a few times.
3. Each centre is compared with its neighbours, which connects most clusters.
4. Neighbourhoods that still span several components are compared across them in bounded tiles.
   Large ones are first pruned of members that share too few shingles with other components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from topicmill.llm.components import connected_components
from topicmill.llm.frames import (
    MaterializedTable,
    group_size,
    select_id_and_text,
    skew_join,
    join_wide_rows,
    map_text_batches,
    deduplicate_by_id,
)
from topicmill.llm.minhash import LEFT, RIGHT, VALUE_BYTES, MinHash
from topicmill.sources.scratch import ScratchTable, materialize

# Approximate document and shingle limits per block when splitting a neighbourhood.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18

_TILE_KEY = ["centre", "left_block", "right_block"]
_MEMBER_COLUMNS = ["centre", "doc_id", "n_shingles", "component"]


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id, kept``.

    Texts are split on ASCII whitespace with ASCII case folding. Two documents are linked if their
    shingle sets meet the Jaccard threshold, which is always verified on the full sets. Each
    connected component uses its smallest id as ``component_id``, and that document is kept.

    A text shorter than a shingle has one shingle. A null or blank text has none and forms a
    singleton cluster. Texts are never truncated. Ids are made unique by ``deduplicate_by_id``,
    other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    sketches, duplicates = _compute_sketches(docs, minhash)
    is_representative = coalesce("first_id", "doc_id") == col("doc_id")
    with_first_id = skew_join(
        sketches.where(col("n_shingles") > 0), duplicates, ["digest"], "left"
    )
    neighbours = _find_bucket_neighbours(
        with_first_id.where(is_representative), minhash
    )
    candidates = _candidates(neighbours, sketches, docs)

    roots = connected_components(
        _find_similar_pairs(_build_star_tiles(neighbours), candidates, minhash)
    )
    unresolved = _find_unresolved_members(
        _with_root(neighbours, roots, "doc_id", "component")
    )
    if unresolved.figures["n_crowded"]:
        unresolved = _find_unresolved_members(
            _prune_unlinkable_members(unresolved.rows, candidates, minhash)
        )
    if unresolved.n_rows:
        new_edges = MaterializedTable(
            _find_similar_pairs(_block_tiles(unresolved.rows), candidates, minhash),
            "links",
        )
        if new_edges.n_rows:
            roots = connected_components(new_edges.rows.union(roots.rows))
    candidates.discard()

    duplicate_roots = MaterializedTable(
        _with_root(duplicates.rows, roots, "first_id", "shared"), "copied_roots"
    )
    with_roots = _with_root(sketches, roots, "doc_id", "own")
    component = coalesce("shared", "own")
    return skew_join(with_roots, duplicate_roots, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _with_root(
    df: DataFrame, roots: MaterializedTable, column: str, output_column: str
) -> DataFrame:
    """Add the component root of ``column``, which is the join key and must not be skewed."""
    joined = df.join(roots.for_join(), col(column) == col("node"), "left")
    return joined.withColumn(output_column, coalesce("root", column)).drop(
        "node", "root"
    )


def _compute_sketches(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, MaterializedTable]:
    """Return each document's sketch and the ``first_id`` of each duplicated shingle set."""
    schema = "n_shingles BIGINT, digest BINARY, signature BINARY"
    sketch = map_text_batches(col("text"), lambda: minhash.sketch, schema)
    sketched = docs.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = materialize(sketched, "sketches")
    by_digest = sketches.where(col("n_shingles") > 0).groupBy("digest")
    sets = by_digest.agg(F.min("doc_id").alias("first_id"), group_size())
    return sketches, MaterializedTable(sets.where(col("group_size") > 1), "copied_sets")


def _find_bucket_neighbours(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return distinct ``centre, doc_id, n_shingles`` rows for non-centre bucket members."""
    width = minhash.band_rows * VALUE_BYTES
    bands = explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band")
    bucket = xxhash64("band", substring("signature", col("band") * width + 1, width))
    banded = sketches.select("*", bands).select(
        bucket.alias("bucket"), "doc_id", "n_shingles"
    )
    # Nearly all buckets are singletons, so shuffle only the keys to find those with collisions.
    bucket_sizes = banded.groupBy("bucket").agg(group_size())
    collisions = MaterializedTable(
        bucket_sizes.where(col("group_size") > 1), "shared_buckets"
    )
    members = materialize(
        skew_join(banded, collisions, ["bucket"]).drop("group_size"), "members"
    )
    centre = min_by("doc_id", struct("n_shingles", "doc_id")).alias("centre")
    centres = MaterializedTable(
        members.groupBy("bucket").agg(centre, group_size()), "centres"
    )
    neighbours = skew_join(members, centres, ["bucket"]).where(
        col("doc_id") != col("centre")
    )
    return materialize(
        neighbours.select("centre", "doc_id", "n_shingles").distinct(), "neighbours"
    )


def _candidates(
    neighbours: DataFrame, sketches: DataFrame, docs: DataFrame
) -> ScratchTable:
    """Store the signature and text of documents with a neighbour. This is the last corpus scan."""
    ids = neighbours.select(
        explode(array("centre", "doc_id")).alias("doc_id")
    ).distinct()
    candidate_ids = MaterializedTable(ids, "candidate_ids")
    signatures = join_wide_rows(
        sketches.select("doc_id", "signature"), candidate_ids, ["doc_id"]
    )
    texts = join_wide_rows(docs, candidate_ids, ["doc_id"])
    return ScratchTable(texts.join(signatures, "doc_id"), "candidates")


def _n_blocks(n_docs: Column, n_shingles: Column) -> Column:
    blocks_needed = greatest(n_docs / BLOCK_DOCUMENTS, n_shingles / BLOCK_SHINGLES)
    return least(ceil(blocks_needed), n_docs)


def _assign_block(n_blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _explode_blocks(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _build_star_tiles(neighbours: DataFrame) -> DataFrame:
    """Build one tile per block of a centre's neighbours, with the centre on the left side."""
    n_blocks = _n_blocks(count("*"), F.sum("n_shingles")).alias("n_blocks")
    block_counts = MaterializedTable(
        neighbours.groupBy("centre").agg(n_blocks, group_size()), "stars"
    )
    members = skew_join(neighbours, block_counts, ["centre"]).select(
        "centre",
        _assign_block("n_blocks").alias("right_block"),
        lit(RIGHT).alias("side"),
        "doc_id",
    )
    centres = block_counts.rows.select(
        "centre", _explode_blocks(col("n_blocks")), lit(LEFT), "centre"
    )
    return members.union(centres).withColumns(
        {"left_block": lit(0), "component": col("doc_id")}
    )


def _block_tiles(members: DataFrame) -> DataFrame:
    """Pair each outer block with itself and every other block. Inner-inner tiles are skipped."""
    is_inner = col("component") == col("main")
    n_outer = col("n_outer")
    block = when(is_inner, n_outer + _assign_block("n_inner")).otherwise(
        _assign_block("n_outer")
    )
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    other_block = col("other_block")
    side = (
        when(block < other_block, LEFT)
        .when(block > other_block, RIGHT)
        .otherwise(LEFT | RIGHT)
    )
    return members.withColumn("other_block", _explode_blocks(n_tiles)).select(
        "centre",
        least(block, other_block).alias("left_block"),
        greatest(block, other_block).alias("right_block"),
        side.alias("side"),
        "doc_id",
        "component",
    )


def _find_similar_pairs(
    tiles: DataFrame, candidates: ScratchTable, minhash: MinHash
) -> DataFrame:
    by_tile = tiles.join(candidates.rows, "doc_id").groupBy(*_TILE_KEY)
    return by_tile.applyInArrow(lambda tile: minhash.links(tile), "a BIGINT, b BIGINT")


def _find_unresolved_members(members: DataFrame) -> MaterializedTable:
    """Return the members of neighbourhoods that span more than one component.

    If a neighbourhood needs several blocks, its largest component is marked as ``main`` and gets
    ``n_inner`` dedicated blocks. All other members are split across ``n_outer`` blocks.
    """
    members = members.select(*_MEMBER_COLUMNS)
    component_stats = members.groupBy("centre", "component").agg(
        group_size(),
        F.sum("n_shingles").alias("size"),
        F.min("n_shingles").alias("fewest"),
    )
    neighbourhood_stats = component_stats.groupBy("centre").agg(
        F.max(struct("group_size", "size", "component")).alias("largest"),
        *(F.sum(name).alias(name) for name in ("group_size", "size")),
        F.min("fewest").alias("fewest"),
    )
    n_docs = col("group_size")
    n_shingles = col("size")
    main = when(_n_blocks(n_docs, n_shingles) > 1, col("largest"))
    main_docs, main_shingles = (
        coalesce(main[name], lit(0)) for name in ("group_size", "size")
    )
    multi_component = neighbourhood_stats.where(
        col("largest.group_size") < n_docs
    ).select(
        "centre",
        "group_size",
        "fewest",
        main["component"].alias("main"),
        _n_blocks(main_docs, main_shingles).alias("n_inner"),
        _n_blocks(n_docs - main_docs, n_shingles - main_shingles).alias("n_outer"),
    )
    unresolved = skew_join(
        members, MaterializedTable(multi_component, "mixed"), ["centre"]
    )
    return MaterializedTable(unresolved, "unsettled", n_crowded=count("main"))


def _prune_unlinkable_members(
    members: DataFrame, candidates: ScratchTable, minhash: MinHash
) -> DataFrame:
    """Filter out members of large neighbourhoods that provably cannot link to another component.

    Boilerplate puts many unrelated documents into one bucket. At threshold t, a link needs an
    overlap of t / (1 + t) of the summed set sizes, and only shingles in another component count.
    """
    is_large = col("main").isNotNull()
    docs_to_check = MaterializedTable(
        members.where(is_large).select("doc_id", "component").distinct(), "crowd"
    )
    shingle_set = map_text_batches(
        col("text"), lambda: minhash.shingle_sets, "ARRAY<BIGINT>"
    ).alias("own")
    texts = candidates.rows.join(docs_to_check.for_join(), "doc_id")
    sets = ScratchTable(texts.select("doc_id", "component", shingle_set), "sets")
    shingles = sets.rows.select("doc_id", "component", explode("own").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common"), group_size()
    )
    common_shingles = MaterializedTable(
        shingle_stats.where("is_common").drop("is_common"), "common_shingles"
    )
    by_doc = skew_join(shingles, common_shingles, ["shingle"]).groupBy("doc_id")
    counts = MaterializedTable(
        by_doc.agg(count("*").alias("n_common")), "common_counts"
    )
    sets.discard()

    size = col("n_shingles")
    overlap = col("n_common")
    min_percent = minhash.min_percent
    is_linkable = (100 * overlap >= min_percent * size) & (
        (100 + min_percent) * overlap >= min_percent * (size + col("fewest"))
    )
    linkable = (
        members.where(is_large).join(counts.for_join(), "doc_id").where(is_linkable)
    )
    return linkable.select(*_MEMBER_COLUMNS).union(
        members.where(~is_large).select(*_MEMBER_COLUMNS)
    )
