"""Group near duplicates using an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is indexed under every (coordinate, value) pair. Two nodes that collide ``t`` times
   must collide at least once outside their ``t - 1`` longest posting lists, so only the remaining
   lists (the node's prefix) are merged. The long lists, caused by boilerplate, are skipped, and
   their collisions are counted from the signatures of candidate pairs. See Li, Lu and Lu,
   "Efficient Merging and Filtering Algorithms for Approximate String Searches" (ICDE 2008).
3. Posting lists are split into chunks. Each chunk emits only a spanning forest of its pairs above
   the match threshold, so the cost of a large duplicate group is linear in its size.
4. Each list's members outside its largest component are then compared with all other members,
   chunk by chunk. This covers every pair that could still merge two components.

Every candidate pair is verified against the full shingle sets before it becomes an edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components, relabel
from tillhouse.llm.frames import unique_column_name, with_struct_fields, workspace
from tillhouse.llm.minhash import SKETCH_DDL, MinHashConfig, select_spanning_pairs
from tillhouse.llm.words import RUN_BYTES, slice_by_bytes, sanitize_text
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sieve import broadcast_if_small
from tillhouse.sources.scratch import Scratch, materialize


def group_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    *,
    chunk_nodes: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Texts are compared by their distinct word shingles, with A-Z lowercased; a text shorter than
    the shingle size is a single shingle. ``component_id`` is the smallest id in the connected
    component, and that document is kept. ``chunk_nodes`` bounds the work per task and does not
    affect the result.

    Texts are never truncated. Null or blank texts match nothing. Duplicate input rows produce
    identical output rows, and null ids sort last. Empty input yields an empty result. Other
    columns are ignored.
    """
    return _assign_duplicate_groups(docs, resemblance, chunk_nodes).selectExpr(
        "row.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "row.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    *,
    chunk_nodes: int = 256,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest id is kept. If several rows share that id and text, only one remains.
    """
    key_col = unique_column_name(docs)
    counts = (
        _assign_duplicate_groups(docs, resemblance, chunk_nodes)
        .groupBy("row", "first")
        .count()
    )
    # Join only the keys that have rows to drop, which are far fewer than the documents.
    duplicate_keys = counts.filter("row != first OR count > 1")
    duplicate_keys = materialize(
        duplicate_keys.selectExpr(f"row AS {key_col}", "row = first AS is_first")
    )
    join_condition = _row_key() == F.col(key_col)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), join_condition, "anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("is_first").select(key_col)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = docs.join(
        broadcast_if_small(repeated_canonical_keys), join_condition
    )
    return unique_docs.union(canonical_copies.dropDuplicates([key_col]).drop(key_col))


def _row_key() -> Column:
    """Build a key that sorts by id and distinguishes texts with null or duplicate ids."""
    return F.expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS text_hash)"
    )


def _assign_duplicate_groups(
    docs: DataFrame, resemblance: MinHashConfig, chunk_nodes: int
) -> DataFrame:
    """Return each document's ``row`` key, shingle set ``size`` and its group's ``first`` key."""
    texts = docs.select(_row_key().alias("row"), sanitize_text().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        row_digests, nodes = _deduplicate_shingle_sets(texts, resemblance, scratch)
        postings = scratch.store(_build_prefix_postings(nodes, resemblance, scratch))
        indexed_nodes = nodes.drop("signature").join(
            postings.select("node").distinct(), "node"
        )
        indexed_nodes = scratch.store(
            indexed_nodes.withColumn("component", F.col("node"))
        )
        node_lookup = broadcast_if_small(indexed_nodes.select("row", "node"))
        texts = scratch.store(
            texts.join(node_lookup, "row").drop("row").dropDuplicates(["node"])
        )

        spanning_pairs = _find_candidate_pairs(
            _build_single_chunk_tiles(postings, indexed_nodes, chunk_nodes),
            resemblance,
            True,
        )
        labels = connected_components(
            _confirmed(spanning_pairs, texts, resemblance), scratch
        )

        indexed_nodes = relabel(indexed_nodes, labels, "component")
        cross_pairs = _find_candidate_pairs(
            _build_cross_component_tiles(postings, indexed_nodes, chunk_nodes, scratch),
            resemblance,
            False,
        )
        cross_edges = relabel(
            _confirmed(cross_pairs, texts, resemblance), labels, "a", "b"
        )
        indexed_nodes = relabel(
            indexed_nodes, connected_components(cross_edges, scratch), "component"
        )

        labeled_nodes = scratch.store(
            indexed_nodes.select("digest", "row", "component")
        )
        representatives = labeled_nodes.groupBy("component").agg(
            F.min("row").alias("leader")
        )
        labeled_nodes = join_lookup(
            labeled_nodes, representatives, ["component"]
        ).select("digest", "leader")
        canonical_keys = join_lookup(
            nodes.select("digest", "row"), labeled_nodes, ["digest"]
        )
        canonical_keys = canonical_keys.selectExpr(
            "digest", "coalesce(leader, row) AS first"
        )
        df = join_lookup(row_digests, canonical_keys, ["digest"])
        return materialize(
            df.selectExpr("row", "size", "coalesce(first, row) AS first")
        )


def _deduplicate_shingle_sets(
    texts: DataFrame, resemblance: MinHashConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set digest, and one node (id and sketch) per distinct set."""

    @F.arrow_udf(SKETCH_DDL)
    def compute_sketches(batch: pa.Array) -> pa.Array:
        slices = slice_by_bytes(batch, RUN_BYTES // 4)
        return pa.concat_arrays(
            [resemblance.sketch(batch[row_slice]) for row_slice in slices]
        )

    with Scratch(texts.sparkSession) as local_scratch:
        sketches = local_scratch.store(
            with_struct_fields(texts, compute_sketches("text")).drop("text")
        )
        sketch_aggs = (
            F.first(name).alias(name)
            for name in ("size", "signature", "marks", "parity")
        )
        nodes = (
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("row"), *sketch_aggs)
        )
        return (
            scratch.store(sketches.select("row", "size", "digest")),
            scratch.store(nodes.withColumn("node", F.monotonically_increasing_id())),
        )


def _build_prefix_postings(
    nodes: DataFrame, resemblance: MinHashConfig, scratch: Scratch
) -> DataFrame:
    """Return ``list``, ``length`` and ``node`` for posting lists shared by two or more prefixes."""
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    shared_lists = scratch.store(postings.groupBy("list").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "list")))
    ranked = (
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(rarest_first.alias("lists"))
    )
    prefix_length = F.greatest(
        F.size("lists") - (resemblance.min_collisions - 1), F.lit(0)
    )
    prefixes = scratch.store(
        ranked.select(
            "node", F.explode(F.slice("lists.list", 1, prefix_length)).alias("list")
        )
    )
    # Near duplicates share most of their posting lists, so deduplicate lists by membership.
    member_hashes = {
        f"members_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in (0, 1)
    }
    lists = prefixes.groupBy("list").agg(
        F.count("*").alias("length"),
        *(expr.alias(name) for name, expr in member_hashes.items()),
    )
    lists = (
        lists.filter("length > 1")
        .groupBy("length", *member_hashes)
        .agg(F.min("list").alias("list"))
    )
    return join_lookup(prefixes, lists.select("list", "length"), ["list"], "inner")


def _gather_chunk_sketches(
    df: DataFrame, indexed_nodes: DataFrame, *keys: str
) -> DataFrame:
    """Collect the node sketches of each chunk into a ``members`` array."""
    member = F.struct("node", "component", "size", "marks", "parity")
    df = df.select("node", *keys).join(
        indexed_nodes.select("node", member.alias("member")), "node"
    )
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )


def _build_single_chunk_tiles(
    postings: DataFrame, indexed_nodes: DataFrame, chunk_nodes: int
) -> DataFrame:
    """Build one tile per chunk. Long lists are hash-partitioned twice so their chunks overlap."""
    n_chunks_sql = (
        f"shiftleft(1L, CAST(ceil(log2(ceil(length / {chunk_nodes}))) AS int))"
    )
    salts_sql = f"sequence(0, if(length > {chunk_nodes}, 1, 0))"
    df = postings.withColumn("cut", F.explode(F.expr(salts_sql)))
    df = df.withColumn("chunk", F.expr(f"pmod(xxhash64(cut, node), {n_chunks_sql})"))
    return _gather_chunk_sketches(df, indexed_nodes, "list", "cut", "chunk").selectExpr(
        "members", "0 AS split"
    )


def _build_cross_component_tiles(
    postings: DataFrame, indexed_nodes: DataFrame, chunk_nodes: int, scratch: Scratch
) -> DataFrame:
    """Build a tile for each pair of chunks that may hold members of different components.

    A list's first ``n_stray`` chunks hold the members outside its largest component. Chunks of
    the largest component are paired with those, but not with each other.
    """
    df = scratch.store(postings.join(indexed_nodes.select("node", "component"), "node"))
    component_sizes = (
        df.groupBy("list", "length", "component").count().filter("count < length")
    )
    largest = component_sizes.groupBy("list").agg(
        F.max(F.struct("count", "component")).alias("main")
    )
    df = join_lookup(df, largest, ["list"], "inner").withColumns(
        {
            "n_stray": F.expr(f"ceil((length - main.count) / {chunk_nodes})"),
            "n_main": F.expr(f"ceil(main.count / {chunk_nodes})"),
        }
    )
    chunk_sql = (
        "if(component = main.component,"
        " n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray))"
    )
    df = df.withColumn("chunk", F.expr(chunk_sql))
    chunks = _gather_chunk_sketches(
        df, indexed_nodes, "list", "n_stray", "n_main", "chunk"
    )
    partner_ids = F.expr("sequence(0, n_stray + if(chunk < n_stray, n_main, 0) - 1)")
    chunk_pairs = chunks.withColumn("partner", F.explode(partner_ids))
    tiles = chunk_pairs.groupBy(
        "list", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    return tiles.agg(F.collect_list("members").alias("halves")).selectExpr(
        "flatten(halves) AS members",
        "if(size(halves) = 2, size(halves[0]), 0) AS split",
    )


def _find_candidate_pairs(
    tiles: DataFrame, resemblance: MinHashConfig, only_spanning: bool
) -> DataFrame:
    """Return the distinct node pairs (``a``, ``b``) that are likely matches within a tile."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = []
            for tile, split in zip(batch["members"], batch["split"].to_pylist()):
                pairs = resemblance.likely_pairs(tile.values, split)
                pairs = (
                    select_spanning_pairs(pairs, len(tile)) if only_spanning else pairs
                )
                candidates.append(tile.values.field("node").to_numpy()[pairs])
            node_pairs = np.concatenate(candidates)
            yield pa.record_batch(
                {"a": node_pairs.min(axis=1), "b": node_pairs.max(axis=1)}
            )

    return tiles.mapInArrow(generate_pairs, "a long, b long").distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_match(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        matches = [
            resemblance.links(a.as_py(), b.as_py()) for a, b in zip(texts_a, texts_b)
        ]
        return pa.array(matches, pa.bool_())

    for side in "ab":
        pairs = pairs.join(
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}"), side
        )
    return pairs.filter(is_match.asNondeterministic()("text_a", "text_b")).select(
        "a", "b"
    )
