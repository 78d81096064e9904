"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated across epochs and split into blocks with equal
token counts. Each source owns a range of the unit interval. Slot ``i`` is assigned to the source
whose range contains the fractional part of ``i * golden ratio``, and a source's n-th slot holds
its n-th block. These points cover the interval evenly, so every contiguous span of the mix is
close to the target proportions.

Only SQL functions are used, and planning the mix does not shuffle any text. Tokens are words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from nightrate.functions.sql import literal
from nightrate.llm.corpus import word_count
from nightrate.llm.ordering import exclusive_prefix_sums
from nightrate.llm.storage import stored
from nightrate.operators.columns import aggregate, with_columns, project

GOLDEN_FRACTION = "0.618033988749894848204587"
CELL_BLOCKS = 4096


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``row_no``, ``doc_id``, ``source``, ``content`` hash and ``size`` for each row.

    A null text has size 0. Duplicate rows and rows with null or equal ids are counted separately.
    A null source is treated as its own source, and other columns are ignored.
    """
    return stored(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "source",
            _content_hash(docs).alias("content"),
            word_count("text").alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = exclusive_prefix_sums(
        sizes.select("source").distinct(), [asc_nulls_last("source")], n="1"
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select("source", weights[col("n") % len(cycle)].alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` token count.

    The budget, ``fraction`` of all tokens, is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    ``weights`` must have one row per source. Sources without a positive weight get no tokens.
    """
    sources = _join_on_source(
        aggregate(sizes, "source", source_size="sum(size)"), weights, "left"
    )
    sources = stored(
        project(
            sources,
            "source",
            "source_size",
            weight="greatest(CAST(weight AS DOUBLE), 0D)",
            cap=f"source_size * {max_epochs}",
        )
    )
    totals = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0D)"
    )
    n_tokens, total_weight = totals.first()

    # Sources reach their caps in order of cap / weight. Capping too few or too many sources
    # underestimates the tokens per unit of weight, so the correct rate is the maximum.
    cumulative = exclusive_prefix_sums(
        sources.filter("weight > 0"),
        [expr("cap / weight")],
        capped="cap",
        spent="weight",
    )
    remaining_expr = f"{literal(float(n_tokens * fraction))} - capped"
    rate_expr = (
        f"({remaining_expr}) / greatest({literal(total_weight)} - spent, weight)"
    )
    [tokens_per_weight] = cumulative.selectExpr(
        f"coalesce(max({rate_expr}), 0D)"
    ).first()
    target_expr = f"least(CAST(cap AS DOUBLE), weight * {literal(tokens_per_weight)})"
    return project(sources, "source", "source_size", target=target_expr)


def mix_sources(
    sizes: DataFrame, targets: DataFrame, block_tokens: int = 1024, seed: int = 0
) -> DataFrame:
    """Return one row per document segment in a block, to be read in ``slot``, ``offset`` order.

    A segment covers ``n_tokens`` starting at ``first_token`` of the document identified by
    ``row_no`` and ``doc_id``, sampled in one ``epoch`` of its ``source``. Each source contributes
    its target rounded to a whole token, so its last block may be partial. Blocks are only emitted
    in scheduled slots, and a source's slots stay empty once its blocks run out. The result is
    deterministic for the same rows and ``seed``, regardless of partitioning. Long documents span
    multiple blocks, empty documents are never sampled, and empty input returns no rows.
    """
    quotas = with_columns(targets, quota="CAST(round(target) AS BIGINT)").filter(
        "quota > 0"
    )
    quotas = with_columns(quotas, n_blocks=f"(quota - 1) div {block_tokens} + 1")
    quotas = stored(
        exclusive_prefix_sums(
            quotas, [asc_nulls_last("source")], source_no="1", first_block="n_blocks"
        )
    )

    epoch_expr = "explode(sequence(0L, (quota - 1) div source_size))"
    samples = with_columns(
        _join_on_source(sizes.filter("size > 0"), quotas, "inner"), epoch=epoch_expr
    )
    sort_keys = ["epoch", xxhash64("content", "epoch", lit(seed)), "row_no"]
    token_spans = exclusive_prefix_sums(
        samples, sort_keys, within=["source_no"], start="size"
    )
    token_spans = with_columns(
        token_spans.filter("start < quota"), stop="least(start + size, quota)"
    )

    [n_blocks] = quotas.selectExpr("coalesce(sum(n_blocks), 0)").first()
    block_expr = (
        f"explode(sequence(start div {block_tokens}, (stop - 1) div {block_tokens}))"
    )
    segments = with_columns(token_spans, block=block_expr)
    segments = segments.join(_schedule_slots(quotas, n_blocks), ["source_no", "block"])
    start_expr = f"greatest(start, block * {block_tokens})"
    return segments.selectExpr(
        "slot",
        f"{start_expr} - block * {block_tokens} AS offset",
        "source",
        "epoch",
        "row_no",
        "doc_id",
        f"{start_expr} - start AS first_token",
        f"least(stop, (block + 1) * {block_tokens}) - {start_expr} AS n_tokens",
    )


def count_sampled_tokens(
    sizes: DataFrame, targets: DataFrame, mix: DataFrame
) -> DataFrame:
    """Join ``sizes`` to ``targets`` and add each row's token count in ``mix`` as ``taken``.

    ``slots`` lists the starting slot of each occurrence of the row in the mix.
    """
    start_slots_expr = "sort_array(collect_list(IF(first_token = 0, slot, NULL)))"
    token_counts = aggregate(
        mix, "row_no", taken="sum(n_tokens)", slots=start_slots_expr
    )
    joined = _join_on_source(sizes, targets, "inner").join(
        token_counts, "row_no", "left"
    )
    return with_columns(
        joined, taken="coalesce(taken, 0)", slots="coalesce(slots, array())"
    )


def get_sampled_documents(docs: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in ``count_sampled_tokens``, ordered by slot.

    Texts are not truncated: the document at which a source reaches its target is included if at
    least half of it fits. Duplicate rows use the slots of the most heavily sampled copy.
    """
    n_samples_expr = "int(round(sum(taken) / sum(size)))"
    slots_expr = f"slice(max(struct(taken, slots)).slots, 1, {n_samples_expr})"
    samples = stored(
        aggregate(
            token_counts.filter("size > 0"), "doc_id", "content", slots=slots_expr
        )
    )
    join_condition = docs["doc_id"].eqNullSafe(samples["doc_id"]) & (
        _content_hash(docs) == samples["content"]
    )
    sampled_docs = docs.join(samples, join_condition).select(
        struct(docs["*"]).alias("row"),
        samples["content"],
        explode(samples["slots"]).alias("slot"),
    )
    return sampled_docs.orderBy("slot", "content").select("row.*")


def _schedule_slots(quotas: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's slots.

    Every gap between the first n points is smaller than 2 / n (Sós, 1958), so using twice as many
    slots as blocks guarantees every source a slot for each of its blocks.
    """
    # Decimals keep the fractional part exact at slot numbers where doubles would lose precision.
    fraction_expr = f"CAST(CAST(id AS DECIMAL(13)) * {GOLDEN_FRACTION} % 1 AS DOUBLE)"
    slots = quotas.sparkSession.range(2 * n_blocks)
    points = project(slots, slot="id", at=f"floor({fraction_expr} * {n_blocks})")

    # Bin the interval to turn the range join into an equi-join with evenly distributed keys.
    source_ranges = project(
        quotas, "source_no", low="first_block", high="first_block + n_blocks - 1"
    )
    bin_expr = f"explode(sequence(low div {CELL_BLOCKS}, high div {CELL_BLOCKS}))"
    assignments = with_columns(points, cell=f"at div {CELL_BLOCKS}").join(
        with_columns(source_ranges, cell=bin_expr), "cell"
    )
    assignments = assignments.filter("at BETWEEN low AND high").select(
        "source_no", "slot"
    )
    return exclusive_prefix_sums(assignments, ["slot"], within=["source_no"], block="1")


def _content_hash(docs: DataFrame) -> Column:
    source = coalesce(concat(lit(":"), docs["source"]), lit(""))
    return xxhash64(docs["doc_id"], source, docs["text"])


def _join_on_source(df: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "_source")
    return df.join(renamed_sources, expr("source <=> _source"), how).drop("_source")
