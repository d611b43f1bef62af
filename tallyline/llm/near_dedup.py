"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

1. Sketch every text. Texts with identical shingle sets collapse into one node.
2. Bucket nodes that match on a band of registers. Full sets are materialized only for nodes that share a bucket.
3. Compare each such node with its leader, the most central node across its buckets. This resolves a
   near-duplicate cluster of any size with one comparison per member.
4. In buckets that are still not connected, compare unresolved members with all other members in tiles of
   bounded size, emitting spanning edges rather than all pairs. A member is pruned only if it has so many
   unique shingles that it provably has no match there.
5. Compute connected components from the edges.

Each comparison estimates similarity from the registers and, unless the estimate is far below the threshold,
verifies it on the full sets, so there are no false positives. The false negative rate is about one in a
million for pairs right at the threshold, and far lower for more similar pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyline.llm.frames import SaltedLookup, materialize_lookup
from tallyline.llm.similarity import Similarity
from tallyline.operators.graph import connected_components
from tallyline.operators.skew import HotKeys
from tallyline.sources.scratch import materialize

# Approximate per-block limits; whichever is reached first applies. Each tile holds two blocks.
BLOCK_SETS = 512
SHINGLES_PER_BLOCK = 1_000_000

_ROW_KEY = ["id_key", "text_key"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component. Rows with that id are ``kept``.

    A text shorter than the shingle size has one shingle. Null, empty and blank texts have none and never
    match. Long texts are not truncated. Matching uses only the text, so duplicate rows get the same result,
    while an id with two texts may get two results. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. Empty input returns no rows.
    """
    keyed_docs = _add_row_keys(docs, id_column, text_column)
    rows = _with_representatives(
        _compute_signatures(keyed_docs, similarity), keyed_docs, similarity
    )
    return rows.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("keeper.id").alias("component_id"),
        col("id").eqNullSafe(col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the smallest id per `find_near_duplicates` component.

    All columns are preserved. Rows without words belong to no group and are always kept.
    """
    keyed_docs = _add_row_keys(docs, id_column, text_column)
    signatures = _compute_signatures(keyed_docs, similarity)
    duplicates = _with_representatives(signatures, keyed_docs, similarity).filter(
        col("serial") != col("keeper.serial")
    )
    has_representative_key = (col("id_key") == col("keeper.id_key")) & (
        col("text_key") == col("keeper.text_key")
    )
    duplicate_keys = SaltedLookup(
        duplicates.select(
            *_ROW_KEY, has_representative_key.alias("repeats_keeper")
        ).distinct(),
        _ROW_KEY,
    )
    deduplicated = duplicate_keys.join(
        keyed_docs, "left_anti", signatures.groupBy(_ROW_KEY).count()
    )
    keys_to_restore = duplicate_keys.table.filter("repeats_keeper")
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.dropDuplicates(_ROW_KEY).join(
                materialize_lookup(keys_to_restore), _ROW_KEY, "left_semi"
            )
        )
    return deduplicated.select("row.*")


def _add_row_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    columns = (
        struct("*"),
        id_column,
        text_column,
        xxhash64(id_column),
        xxhash64(text_column),
    )
    return docs.select(*columns).toDF("row", "id", "text", *_ROW_KEY)


def _compute_signatures(keyed_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize each row's id, row key, text signature and unique ``serial`` number."""
    signatures = keyed_docs.select(
        "id", *_ROW_KEY, similarity.summary(col("text")).alias("summary")
    )
    return materialize(
        signatures.select(
            "id", *_ROW_KEY, "summary.*", monotonically_increasing_id().alias("serial")
        )
    )


def _with_representatives(
    signatures: DataFrame, keyed_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a ``keeper`` column identifying the representative of each row's connected component."""
    has_words = col("size") > 0
    count = F.count("*").alias("count")
    digest_groups = signatures.groupBy("digest").agg(
        F.min(when(has_words, col("serial"))).alias("original"), count
    )
    canonical_nodes = SaltedLookup(digest_groups.filter(col("count") > 1), "digest")
    rows = canonical_nodes.join(signatures, "left", canonical_nodes.table).drop("count")
    rows = rows.withColumn("node", coalesce("original", "serial"))

    nodes = rows.filter(has_words & (col("node") == col("serial")))
    edges = _build_similarity_edges(
        nodes, keyed_docs, signatures.groupBy(_ROW_KEY).count(), similarity
    )
    components = SaltedLookup(connected_components(edges), "node")
    isolated_node = when(col("component").isNull(), col("node")).alias("unlinked")
    joined = components.join(
        rows, "left", canonical_nodes.table.withColumnRenamed("original", "node")
    )
    grouped = joined.withColumn("group", struct("component", isolated_node))

    sort_key = struct(col("id").isNull().alias("lacks_id"), "id", *_ROW_KEY, "serial")
    groups = grouped.groupBy("group").agg(F.min(sort_key).alias("keeper"), count)
    representatives = SaltedLookup(groups.filter(col("count") > 1), "group")
    return representatives.join(grouped, "left", representatives.table).withColumn(
        "keeper", coalesce("keeper", sort_key)
    )


def _build_similarity_edges(
    nodes: DataFrame,
    keyed_docs: DataFrame,
    key_counts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as the set of all similar pairs sharing a bucket."""
    members, bucket_sizes = _bucket_members(nodes, similarity)
    pivot = F.max(struct("centrality", "node")).alias("pivot")
    pivots = SaltedLookup(members.groupBy("bucket").agg(pivot), "bucket")
    best_pivots = (
        pivots.join(members, counts=bucket_sizes)
        .groupBy("node")
        .agg(F.max("pivot").alias("best"))
    )
    leaders = materialize_lookup(
        best_pivots.select(
            "node",
            col("best.centrality").alias("pull"),
            col("best.node").alias("leader"),
        )
    )

    candidate_keys = SaltedLookup(
        nodes.join(leaders, "node").select(*_ROW_KEY, "node", "leader"), _ROW_KEY
    )
    texts = (
        candidate_keys.join(keyed_docs, counts=key_counts)
        .select("node", "leader", "text")
        .dropDuplicates(["node"])
    )
    sets = materialize(
        texts.select("node", "leader", similarity.full_set(col("text")).alias("set"))
    )

    followers = sets.filter(col("node") != col("leader"))
    pairs = HotKeys(sets, "leader").join(
        followers, sets.select("node", "set").toDF("leader", "leader_set")
    )
    verified_pairs = pairs.filter(similarity.is_linked(col("set"), col("leader_set")))
    leader_edges = materialize_lookup(
        verified_pairs.select("node", col("leader").alias("home"))
    )

    assignments = (
        members.join(leaders, "node")
        .join(leader_edges, "node", "left")
        .withColumn("home", coalesce("home", "node"))
    )
    candidates = _prune_dissimilar_candidates(
        _build_candidate_groups(assignments, bucket_sizes), sets, similarity
    )
    tiles = _tiles(candidates, sets).groupBy("anchor", "low", "high")
    tile_edges = tiles.applyInArrow(
        lambda tile: similarity.link_tile(tile), "a bigint, b bigint"
    )
    return tile_edges.union(leader_edges)


def _bucket_members(
    nodes: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the members and per-bucket ``count`` of the LSH buckets that hold more than one node.

    ``centrality`` is the total size of a node's buckets.
    """
    node_buckets = nodes.select(
        "node", "size", explode(similarity.buckets(col("registers"))).alias("bucket")
    )
    shared_buckets = SaltedLookup(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1), "bucket"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = shared_buckets.join(node_buckets, counts=shared_buckets.table).select(
        "bucket", "node", "size", centrality.alias("centrality")
    )
    return materialize(members), shared_buckets.table


def _build_candidate_groups(members: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Group the members of unresolved buckets by ``anchor``, the most central leader of each bucket's members.

    Near-duplicates collide in many buckets, so merging those buckets avoids repeated comparisons.
    """
    anchor = F.max(struct("pull", "leader"))["leader"]
    is_unresolved = F.min("home") != F.max("home")
    buckets = members.groupBy("bucket").agg(
        anchor.alias("anchor"), is_unresolved.alias("is_open")
    )
    anchors = SaltedLookup(buckets.filter("is_open").drop("is_open"), "bucket")
    return materialize(
        anchors.join(members, counts=bucket_sizes)
        .select("anchor", "node", "home", "size")
        .distinct()
    )


def _prune_dissimilar_candidates(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of large candidate groups that have too many unique shingles to match any other member.

    This filters out texts that share only a template or passage in one pass, without pairwise comparisons.
    """
    group_stats = members.groupBy("anchor").agg(
        F.count("*").alias("n"), collect_set("size").alias("sizes")
    )
    large_groups = SaltedLookup(group_stats.filter(col("n") > BLOCK_SETS), "anchor")
    if large_groups.table.isEmpty():
        return members
    group_sizes = large_groups.table.withColumnRenamed("n", "count")
    large_group_sets = sets.join(
        materialize_lookup(large_groups.join(members, "left_semi", group_sizes)), "node"
    )
    shingles = large_group_sets.select(
        "anchor", "node", "size", explode("set.shingles").alias("shingle")
    )
    node_aggs = F.min("node").alias("node"), F.min("size").alias("size")
    shingle_counts = shingles.groupBy("anchor", "shingle").agg(
        *node_aggs, F.count("*").alias("n")
    )
    unique_counts = large_groups.join(
        shingle_counts.filter(col("n") == 1).groupBy("anchor", "node", "size").count(),
        counts=group_sizes,
    )
    dissimilar = unique_counts.filter(
        ~similarity.could_link(col("size"), col("size") - col("count"), col("sizes"))
    )
    return members.join(
        materialize_lookup(dissimilar.select("anchor", "node")),
        ["anchor", "node"],
        "left_anti",
    )


def _tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each member's set to the comparison tiles (``anchor``, ``low``, ``high``) that need it.

    Members linked to the anchor are resolved (``settled``) and need no comparison with each other. The rest
    are hashed into probe blocks. Each tile compares probe block ``low`` with a later probe block or a
    resolved block. The diagonal tile compares it with itself and with the first resolved block, so most
    candidate groups need only one tile.
    """
    is_resolved = col("home") == col("anchor")
    block_fraction = greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_SETS))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, block_fraction)))

    block_counts = members.groupBy("anchor").agg(
        count_blocks(~is_resolved).alias("probes"),
        count_blocks(is_resolved).alias("settled"),
    )
    block_counts = block_counts.dropna(subset="probes").fillna({"settled": 1})
    n_probes, n_resolved, block, other_index = map(
        col, ["probes", "settled", "block", "other"]
    )
    assigned_block = pmod(
        xxhash64("node"), when(is_resolved, n_resolved).otherwise(n_probes)
    )
    assignments = materialize_lookup(
        SaltedLookup(block_counts, "anchor")
        .join(members)
        .withColumn("block", assigned_block)
        .drop("size")
    )

    last_index = when(is_resolved, n_probes - 1).otherwise(n_probes + n_resolved - 2)
    replicated = sets.join(assignments, "node").withColumn(
        "other", explode(sequence(lit(0).cast("bigint"), last_index))
    )
    own_index = (
        when(~is_resolved, block)
        .when(block == 0, other_index)
        .otherwise(n_probes + block - 1)
    )
    low = least(own_index, other_index)
    high = greatest(own_index, other_index)
    flags = (~is_resolved & (block == low)).alias("is_probing"), (low == high).alias(
        "is_diagonal"
    )
    return replicated.select(
        "anchor", low.alias("low"), high.alias("high"), *flags, "node", "home", "set"
    )
