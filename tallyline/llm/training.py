"""Size-limited sampling of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyline.llm.frames import materialize_lookup
from tallyline.sources.scratch import materialize

MAX_CLASSES = 1000

_RANDOM_RANGE = 1 << 52
_MAX_TEXT_SHARE = 0.25


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of ``rows`` and total ``text_bytes`` in a training sample."""

    rows: int = 12_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """A training sample whose ``rows`` have ``text``, ``label`` and a deterministic pseudo-random ``rank``.

    ``sampled`` holds the sample's row count per label, and ``labelled`` the counts before sampling.
    """

    rows: DataFrame
    sampled: Counter
    labelled: Counter


def is_held_out(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` equals ``fold``. Null ids are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Cast ``label`` to an integer and keep the rows where it is 0 or 1."""
    return labels.withColumn("label", col("label").try_cast("int")).filter(
        col("label").isin(0, 1)
    )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> Sample:
    """Draw a class-balanced sample of untruncated texts, joined to ``labels`` by id.

    Ids are sampled before any text is read, so only the sampled texts are shuffled. A small class's
    unused quota goes to the other classes. The result does not depend on input row order.

    Null ids, labels and texts are excluded, as are texts larger than a quarter of the byte limit. Rows
    are deduplicated. An id with several labels yields one example per label, using its lexicographically
    smallest text.
    """
    valid_labels = labels.select(col(id_column).alias("id"), "label").dropna()
    label_counts = Counter(
        dict(valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")

    # The rank is a row's expected position in a random ordering of its class.
    class_size = (
        create_map(*map(lit, chain(*label_counts.items())))[col("label")]
        if label_counts
        else lit(0)
    )
    rank = (
        pmod(xxhash64("id", "label"), lit(_RANDOM_RANGE)) / _RANDOM_RANGE * class_size
    )
    candidates = (
        valid_labels.withColumn("rank", rank)
        .filter(col("rank") < limits.rows)
        .distinct()
    )
    sampled_ids = materialize_lookup(candidates.orderBy("rank").limit(limits.rows))

    size = octet_length("text")
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).join(sampled_ids, "id")
    eligible_texts = texts.filter(size <= limits.text_bytes * _MAX_TEXT_SHARE)
    examples = materialize(
        eligible_texts.groupBy("rank", "label").agg(F.min("text").alias("text"))
    )

    ranked = sorted(examples.select("rank", "label", size.alias("size")).collect())
    selected = [
        row
        for row, total in zip(ranked, accumulate(row.size for row in ranked))
        if total <= limits.text_bytes
    ]
    max_rank = selected[-1].rank if selected else -1
    return Sample(
        examples.filter(col("rank") <= max_rank),
        Counter(row.label for row in selected),
        label_counts,
    )
