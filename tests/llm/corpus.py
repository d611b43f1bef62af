"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row id node digest serial block draw tokens weight rank label size count new kept shard slot epoch n_words "
    "spans item_ids position document _range row_number a.b"
).split()


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of document IDs and texts, with optional languages and sources."""
    return make_df(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def to_binary_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def near_duplicates_by_all_pairs(
    records: Sequence[Sequence], shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle_size) for _, text, *_ in records]
    clusters = list(range(len(records)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if clusters[i] != clusters[j] and (overlap := len(left & right)):
            if 100 * overlap >= min_jaccard_pct * (len(left) + len(right) - overlap):
                clusters = [
                    clusters[i] if cluster == clusters[j] else cluster
                    for cluster in clusters
                ]
    ids_by_cluster = defaultdict(list)
    for cluster, (doc_id, *_) in zip(clusters, records):
        ids_by_cluster[cluster] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_cluster[cluster], default=None) for cluster in clusters]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(records, shingle_sets, min_ids)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
