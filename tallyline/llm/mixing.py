"""Temperature-based source mixing under a token budget, using only DataFrame operations.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the original
proportions and 0 gives uniform weights. The exponent is lowered by bisection until the weights reach a
target entropy or the smallest source reaches a repetition limit, whichever comes first.

Each source is hashed into blocks, which are permuted every epoch and sampled in that order until the
source's token quota is filled. Planning at block level avoids sending a large source to a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tallyline.llm.frames import SaltedLookup, with_preceding_sum
from tallyline.sources.scratch import materialize

ADDED_COLUMNS = ("source_weight", "epoch", "mix_position")

# Each Spark job evaluates the midpoints of several bisection steps at once.
_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 3
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`.

    ``documents`` has one row per sampled copy, with the input columns plus ``source_weight``, a zero-based
    ``epoch`` and a ``mix_position`` in [0, 1]. Sorting by ``mix_position`` interleaves the sources' blocks in
    proportion to their weights. ``weights`` has the ``tokens``, ``weight`` and ``quota`` of each ``source``.
    """

    exponent: float
    weights: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.999,
    max_repeats: float = 1.25,
    budget: int | None = None,
    token_count: Column | None = None,
    block_documents: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Sample ``budget`` tokens (default: the corpus total) using temperature-scaled source weights.

    ``target_entropy`` is a fraction of the entropy of uniform weights. Proportions that already reach it
    are unchanged. No source's quota exceeds ``max_repeats`` times its token count, and a budget that needs
    more raises ``ValueError``. Each quota is met to within half a document. ``token_count`` gives a
    document's size and defaults to its whitespace-delimited word count. Documents are never truncated.

    A null source is treated as a separate source. Null and empty texts count as zero tokens and are sampled
    with their block; sources with no tokens are skipped. Rows with the same id and text, including nulls,
    are sampled together. Input columns listed in `ADDED_COLUMNS` are overwritten. Empty input returns no rows.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("the target entropy must lie between 0 and 1")
    doc_size = (
        regexp_count(text_column, lit(r"\S+")) if token_count is None else token_count
    )
    source_key = xxhash64(source_column).alias("source_key")
    sample_hash = xxhash64(lit(seed), id_column, text_column).alias("draw")
    doc_tokens = greatest(doc_size.cast("bigint"), lit(0)).alias("tokens")
    doc_stats = materialize(
        docs.select(
            col(source_column).alias("source"), source_key, sample_hash, doc_tokens
        )
    )

    by_source = doc_stats.groupBy("source_key", "source").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("count")
    )
    source_stats = materialize(by_source.filter(col("tokens") > 0))
    total = source_stats.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    if budget < 0 or budget > max_repeats * total > 0:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total} within {max_repeats} repeats"
        )

    exponent, norm = _bisect_exponent(source_stats, budget, target_entropy, max_repeats)
    weight = F.pow("tokens", lit(exponent)) / norm
    weights = source_stats.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    )
    n_blocks = ceil(col("count") / block_documents).alias("blocks")
    n_epochs = ceil(col("quota") / col("tokens")).alias("epochs")
    quotas = SaltedLookup(
        weights.select("source_key", "weight", "quota", n_blocks, n_epochs),
        "source_key",
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return quotas.join(df, counts=source_stats).withColumn(
            "block", xxhash64("source_key", pmod("draw", "blocks"))
        )

    doc_blocks = assign_blocks(doc_stats)
    plan = SaltedLookup(_plan_blocks(doc_blocks, seed), "block")
    rows = assign_blocks(
        docs.drop(*ADDED_COLUMNS).select(
            struct("*").alias("row"), source_key, sample_hash
        )
    )
    rows_with_plan = plan.join(rows, counts=doc_blocks.groupBy("block").count())
    sampled = rows_with_plan.filter(col("is_whole") | (col("draw") <= col("last_draw")))
    documents = sampled.select(
        "row.*", col("weight").alias("source_weight"), "epoch", "mix_position"
    )
    return Mixture(
        exponent, weights.select("source", "tokens", "weight", "quota"), documents
    )


def _bisect_exponent(
    source_stats: DataFrame, budget: int, target_entropy: float, max_repeats: float
) -> tuple[float, float]:
    """Return the smallest exponent within both limits (1 if there is none) and its normalisation constant.

    The entropy and the smallest source's repeat count both decrease as the exponent increases.
    """
    raw_weight = F.pow("tokens", "exponent")
    norm = F.sum(raw_weight)
    entropy = log(norm) - F.sum(raw_weight * log(raw_weight)) / norm
    repeats = F.max(raw_weight / col("tokens")) * budget / norm
    is_feasible = (entropy <= log(count("*")) * target_entropy + _TOLERANCE) & (
        repeats <= max_repeats + _TOLERANCE
    )

    best, step_size, n_steps = (1.0, 1.0), 1.0, 1 << _HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        step_size /= n_steps
        grid = source_stats.select(
            "tokens", explode(sequence(lit(0), lit(n_steps))).alias("step")
        )
        candidates = grid.withColumn(
            "exponent", best[0] - col("step") * step_size
        ).filter(col("exponent") >= 0)
        results = (
            candidates.groupBy("exponent")
            .agg(norm.alias("norm"), is_feasible.alias("is_within"))
            .collect()
        )
        feasible = [
            (row.exponent, row.norm)
            for row in results
            if row.is_within or row.exponent == best[0]
        ]
        best = min(feasible, default=best)
    return best


def _plan_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch. A partial block includes documents up to ``last_draw``."""
    # Group by block only: with the source as a key too, Spark could skip the shuffle and leave a source in one task.
    source_aggs = (
        F.max(name).alias(name) for name in ("source_key", "quota", "epochs")
    )
    blocks = (
        doc_blocks.filter(col("quota") > 0)
        .groupBy("block")
        .agg(F.sum("tokens").alias("size"), *source_aggs)
    )
    epoch = explode(sequence(lit(0), col("epochs").cast("int") - 1))
    block_epochs = blocks.withColumn("epoch", epoch).withColumn(
        "turn", xxhash64(lit(seed), "block", "epoch")
    )
    schedule = with_preceding_sum(
        block_epochs, "source_key", ["epoch", "turn", "block"], "size"
    )

    remaining_quota = col("quota") - col("preceding")
    midpoint = (col("preceding") + least(remaining_quota, "size") / 2) / col("quota")
    columns = (
        remaining_quota.alias("room"),
        (col("size") <= remaining_quota).alias("is_whole"),
        midpoint.alias("mix_position"),
    )
    selected_blocks = materialize(
        schedule.filter(remaining_quota >= 0).select("block", "epoch", *columns)
    )

    # Each source has at most one partial block, which is truncated at the nearest document boundary.
    partial_blocks = SaltedLookup(
        selected_blocks.filter(~col("is_whole")).select("block", "room"), "block"
    )
    doc_groups = (
        partial_blocks.join(doc_blocks)
        .groupBy("block", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
    )
    doc_midpoint = (
        F.sum("tokens").over(Window.partitionBy("block").orderBy("draw"))
        - col("tokens") / 2
    )
    within_quota = doc_groups.withColumn("fits", doc_midpoint <= col("room")).filter(
        "fits"
    )
    cutoffs = within_quota.groupBy("block").agg(F.max("draw").alias("last_draw"))
    return selected_blocks.drop("room").join(cutoffs, "block", "left")
