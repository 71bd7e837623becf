"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order, once per allowed epoch, and
split into blocks of equal word count. Block ``k`` of a source has the quotient
``target / (2k + 1)``. Blocks are selected and assigned to shards in descending quotient order, so
every shard has integer quotas and any prefix of the shards matches the targets as closely as the
block size allows.

Only DataFrame functions are used. Texts are scanned once for word counts and are never sorted.
Offsets come from range-partitioned running totals, so a large source spans many tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import unique_column_name, workspace
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import add_row_number, add_running_totals
from tillhouse.sources.scratch import materialize

# Takes ``source`` and ``source_size``, one row per source, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

# The block size is capped so that the average source gets at least this many blocks.
MIN_BLOCKS_PER_SOURCE = 256


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of documents; see ``plan_mix``."""

    docs: DataFrame
    seed: int
    block_words: int
    # doc_id, source, size, and the sampling hash (``draw``) that orders a source's documents.
    sizes: DataFrame
    # source, draw, and the document's word offset (``start``) within its source.
    line: DataFrame
    # source, block and shard of every selected block.
    blocks: DataFrame
    # source, source_size, weight, target, and the cutoff where the last block ends: after
    # ``epochs`` full epochs, ``cut_words`` words into the document whose hash is ``cut_draw``.
    sources: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return _compute_shard_quotas(self.blocks)

    def shares(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        partial_epoch_words = (
            F.when(F.col("draw") < F.col("cut_draw"), F.col("size"))
            .when(F.col("draw") == F.col("cut_draw"), F.col("cut_words"))
            .otherwise(0)
        )
        df = join_lookup(self.sizes, self.sources, ["source"], match_nulls=True)
        df = df.withColumn(
            "taken", F.col("epochs") * F.col("size") + partial_epoch_words
        )
        return df.select("doc_id", "size", "source_size", "target", "taken", "source")

    def placements(self) -> DataFrame:
        """Return each document's ``shard`` per ``epoch``, based on the block it starts in."""
        df = join_lookup(
            self.sizes, self.line, ["source", "draw"], "inner", match_nulls=True
        )
        df = join_lookup(df, self.sources, ["source"], match_nulls=True)
        occurrences = _document_occurrences(
            F.col("draw"), F.struct("epochs", "cut_draw", "cut_words")
        )
        df = df.select("*", F.posexplode(occurrences).alias("epoch", "words")).select(
            "doc_id",
            "source",
            "epoch",
            F.coalesce("words", "size").alias("words"),
            F.expr(f"(epoch * source_size + start) DIV {self.block_words}").alias(
                "block"
            ),
        )
        return join_lookup(df, self.blocks, ["source", "block"], match_nulls=True).drop(
            "block"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row for each time a document is sampled.

        If a source's last block ends inside a document, that occurrence is truncated at the
        cutoff. Sampling a row depends only on its source's cutoff, so no text is shuffled unless
        the sources table is too large to broadcast.
        """
        temp_col = unique_column_name(self.docs)
        cutoff = F.struct("source", "epochs", "cut_draw", "cut_words").alias(temp_col)
        same_source = F.col(temp_col)["source"].eqNullSafe(F.col("source"))
        df = self.docs.filter(F.col("text").rlike(WORD_PATTERN)).join(
            self.sources.select(cutoff), same_source
        )
        df = df.withColumn(
            temp_col,
            F.explode(
                _document_occurrences(_sampling_hash(self.seed), F.col(temp_col))
            ),
        )
        words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
        truncated_text = F.array_join(
            F.slice(words, 1, F.col(temp_col).cast("int")), ""
        )
        text = F.when(F.col(temp_col).isNull(), F.col("text")).otherwise(truncated_text)
        return df.withColumn("text", text).drop(temp_col)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 256,
    shard_blocks: int = 65_536,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Blocks have at most ``block_words`` words, and each source meets its
    target to within about one block. Quotient ties go to the source that sorts first.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled,
    nor are sources without a positive weight. A long text spans multiple blocks. Duplicate rows
    are each counted and are sampled identically. Empty input yields an empty mix. Other columns
    are ignored here and preserved by ``Mix.documents``. The result depends only on the rows and
    the ``seed``, not on row order.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with workspace(docs.sparkSession) as scratch:
        sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                word_count.alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        source_sizes = scratch.store(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = _with_targets(
            scratch.store(weight_fn(source_sizes)), budget, max_epochs
        )
        n_sources, target_words = sources.selectExpr(
            "count(*)", "coalesce(sum(target), 0)"
        ).first()
        target_words = int(target_words + 0.01)
        block_words = max(
            1,
            min(
                block_words, target_words // (MIN_BLOCKS_PER_SOURCE * max(n_sources, 1))
            ),
        )
        offsets = materialize(_compute_document_offsets(sizes))
        quotients = _compute_block_quotients(offsets, sources, max_epochs, block_words)
        blocks = materialize(
            _select_top_blocks(
                quotients, round(target_words / block_words), shard_blocks
            )
        )
        sources = materialize(
            _with_cutoffs(
                sources, offsets, _compute_shard_quotas(blocks), max_epochs, block_words
            )
        )
    return Mix(docs, seed, block_words, sizes, offsets, blocks, sources)


def weights_from_table(weights: DataFrame) -> WeightFunction:
    """Build a weight function from a ``source`` and ``weight`` table, summing duplicate sources."""
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: join_lookup(
        sources, source_weights, ["source"], match_nulls=True
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    weight = F.get(
        F.lit(list(weights)), ((F.col("position") - 1) % len(weights)).cast("int")
    )
    order_by = [F.asc_nulls_last("source")]
    return (
        lambda sources: add_row_number(sources, order_by)
        .withColumn("weight", weight)
        .drop("position")
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts, iteratively redistributing exhausted sources' shortfall."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * max_epochs
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = max_words <= weight * words_per_weight
        n_exhausted, remaining_words, remaining_weight = sources.select(
            F.count_if(is_exhausted),
            F.sum("source_size") * budget
            - F.sum(F.when(is_exhausted, max_words).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = remaining_words / remaining_weight
        prev_n_exhausted = n_exhausted


def _compute_document_offsets(sizes: DataFrame) -> DataFrame:
    """Compute word offsets in each source's seeded order. Duplicate rows share one range."""
    spans = sizes.filter("size > 0").groupBy("source", "draw")
    spans = spans.agg(F.sum("size").alias("span"), F.count("*").alias("copies"))
    end_offsets = add_running_totals(
        spans, ["draw"], {"stop": F.col("span")}, ["source"]
    )
    return end_offsets.selectExpr(
        "source", "draw", "copies", "stop - span AS start", "stop"
    )


def _compute_block_quotients(
    offsets: DataFrame, sources: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Compute block quotients, exploding each document and epoch into the blocks starting in it."""
    df = join_lookup(
        offsets, sources.filter("target > 0"), ["source"], "inner", match_nulls=True
    )
    df = df.withColumn("epoch", F.explode(F.lit(list(range(max_epochs))))).selectExpr(
        "source",
        "target",
        f"(epoch * source_size + start + {block_words - 1}) DIV {block_words} AS first",
        f"(epoch * source_size + stop - 1) DIV {block_words} AS last",
    )
    blocks = df.filter("first <= last").withColumn(
        "block", F.explode(F.sequence("first", "last"))
    )
    return blocks.selectExpr("source", "block", "target / (2 * block + 1) AS quotient")


def _select_top_blocks(
    quotients: DataFrame, n_blocks: int, shard_blocks: int
) -> DataFrame:
    ranked = add_row_number(quotients, [F.desc("quotient"), F.asc_nulls_last("source")])
    selected = ranked.filter(F.col("position") <= n_blocks)
    return selected.selectExpr(
        "source", "block", f"(position - 1) DIV {shard_blocks} AS shard"
    )


def _compute_shard_quotas(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))


def _with_cutoffs(
    sources: DataFrame,
    offsets: DataFrame,
    quotas: DataFrame,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Add the epoch, document and word offset at which each source's last block ends."""
    allocated = quotas.groupBy("source").agg(
        (F.sum("blocks") * block_words).alias("won")
    )
    sampled_words_sql = f"least(coalesce(won, 0), {max_epochs} * source_size)"
    coverage = join_lookup(sources, allocated, ["source"], match_nulls=True).selectExpr(
        *("source", "source_size", "weight", "target"),
        f"{sampled_words_sql} DIV greatest(source_size, 1) AS epochs",
        f"{sampled_words_sql} % greatest(source_size, 1) AS rest",
    )
    contains_cutoff = F.expr("start <= rest AND rest < stop")
    cutoffs = join_lookup(
        offsets, coverage, ["source"], "inner", match_nulls=True, where=contains_cutoff
    )
    cutoffs = cutoffs.selectExpr(
        "source", "draw AS cut_draw", "(rest - start) DIV copies AS cut_words"
    )
    return join_lookup(coverage, cutoffs, ["source"], match_nulls=True).drop("rest")


def _document_occurrences(sampling_hash: Column, cutoff: Column) -> Column:
    """Build an array with one element per occurrence: its word count if truncated, else null."""
    n_full = cutoff["epochs"] + F.when(sampling_hash < cutoff["cut_draw"], 1).otherwise(
        0
    )
    occurrences = F.array_repeat(F.lit(None).cast("long"), n_full.cast("int"))
    is_truncated = (sampling_hash == cutoff["cut_draw"]) & (cutoff["cut_words"] > 0)
    return F.when(
        is_truncated, F.array_append(occurrences, cutoff["cut_words"])
    ).otherwise(occurrences)
