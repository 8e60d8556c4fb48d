"""Exact Jaccard similarity join on the word shingles of documents, using vertical partitioning.

The global shingle order is partitioned into fragments (Rong et al., ICDE 2017). The overlap of two sets is counted per
fragment and summed per pair, so no task needs both complete sets. Prefix filtering limits the count to pairs that share
a prefix shingle. This loses no matches and stops common passages from pairing up every document that contains them.

The input has ``doc_id`` and ``text``; other columns are ignored or passed through. Throughout this module:

- A document's shingle set holds its distinct n-grams of ``width`` words. A shorter text is a single shingle. A null or
  blank text has an empty set, which matches nothing.
- Even a very long text is shingled by a single task, and its set is then split by fragment like any other.
- Two documents match when 100 * intersection >= ``percent`` * union.
- Every row is a separate document, even if its id is null or duplicated. Empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    to_json,
    xxhash64,
)

from studypace.frames import join_null_safe, spread
from studypace.llm.components import components_of, with_component_min, with_roots
from studypace.llm.rows import document_join_key, split_by_document_keys, row_struct
from studypace.llm.shingles import (
    FRAGMENT_SHIFT,
    SKETCH_WORDS,
    RankedSets,
    build_ranked_sets,
)
from studypace.operators.large_groups import SkewedKeys, with_group_aggregate
from studypace.sources.workspace import Materializer, drafts, materialize

_FIRST_DEPTH = 16
_DEPTH_GROWTH = 256
_FULL_DEPTH = 1 << 62
_TILE_SIDE = 1024
_TILE = ["shingle", "stray_band", "member_band"]


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` is the smallest id with an
    identical shingle set. Each is null only if every id in its group is null.
    """
    return _group_documents(documents, width, percent).select(
        "identity.doc_id",
        col("size").alias("n_shingles"),
        col("component_first.doc_id").alias("component_id"),
        col("first.doc_id").alias("class_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Rows to drop are identified from ids and hashes alone, and the texts are only joined against those keys. Among rows
    with the same id and text, the one whose other columns sort first is kept.
    """
    key_counts = (
        _group_documents(documents, width, percent)
        .groupBy("identity", "component_first")
        .count()
    )
    is_canonical = (col("identity") == col("component_first")).alias("is_keeper")
    keys = key_counts.select(
        "identity.doc_id",
        col("identity.text_hash").alias("digest"),
        is_canonical,
        "count",
    )
    keys = materialize(
        keys.filter(~col("is_keeper") | (col("count") > 1)).drop("count"),
        "unwanted-rows",
    )
    _, unique_rows = split_by_document_keys(documents, xxhash64("text"), keys)
    if keys.filter("is_keeper").isEmpty():
        return unique_rows
    duplicate_rows, _ = split_by_document_keys(
        documents, xxhash64("text"), keys.filter("is_keeper")
    )
    duplicate_groups = duplicate_rows.select(document_join_key(), row_struct()).groupBy(
        "identity"
    )
    deduplicated = duplicate_groups.agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def similar_pairs(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return every matching pair of distinct shingle sets.

    The columns are ``class_id``, ``other_class_id`` (the larger id), ``intersection`` and ``union``. The output is
    roughly quadratic in the size of a near-duplicate group; :func:`near_duplicate_groups` avoids that cost.
    """
    with drafts(documents.sparkSession) as store:
        sets = _build_ranked_sets(documents, width, percent, store)
        postings = _prefix_postings(sets.contenders.withColumn("root", col("node")))
        unresolved = store(_cross_component_postings(postings, 1), "postings")
        edges = _verify_pairs(
            store(_generate_candidate_pairs(unresolved, percent, _FULL_DEPTH), "pairs"),
            sets.contenders,
            percent,
        )
        for endpoint in ("node", "other"):
            class_ids = sets.classes.select(
                col("node").alias(endpoint), col("first").alias(f"{endpoint}_first")
            )
            edges = edges.join(class_ids, endpoint)
        pairs = edges.select(
            least("node_first", "other_first")["doc_id"].alias("class_id"),
            greatest("node_first", "other_first")["doc_id"].alias("other_class_id"),
            col("overlap").alias("intersection"),
            (col("sizes") - col("overlap")).alias("union"),
        )
        return materialize(pairs, "similar-pairs")


def _build_ranked_sets(
    documents: DataFrame, width: int, percent: int, store: Materializer
) -> RankedSets:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is a percentage from 1 to 100"
        )
    return build_ranked_sets(documents, width, percent, store)


def _group_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    with drafts(documents.sparkSession) as store:
        sets = _build_ranked_sets(documents, width, percent, store)
        classes = with_component_min(
            sets.classes, _find_components(sets.contenders, percent, store)
        )
        members = join_null_safe(sets.members, classes, ["fingerprint"])
        return materialize(
            members.select("identity", "size", "first", "component_first"),
            "near-duplicates",
        )


def _find_components(
    candidate_sets: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Find the connected components of the similarity graph, skipping pairs already known to be connected.

    Each set is first compared with one likely match, which connects most near-duplicates. Sets that still share a
    posting list with another component are then compared with more of that list on each pass, until it is exhausted.
    Components only merge, so a resolved list stays resolved and each pass reads only the lists still unresolved.
    """
    edges = _verify_pairs(
        store(_pair_with_likely_matches(candidate_sets), "pairs"),
        candidate_sets,
        percent,
    )
    roots = components_of(store(edges, "links"))
    postings = _prefix_postings(with_roots(candidate_sets, roots))
    searched_depth = 1
    depth = _FIRST_DEPTH
    while True:
        unresolved = store(
            _cross_component_postings(postings, searched_depth), "postings"
        )
        pairs = store(_generate_candidate_pairs(unresolved, percent, depth), "pairs")
        edges = (
            pairs
            if pairs.isEmpty()
            else store(_verify_pairs(pairs, candidate_sets, percent), "links")
        )
        if not edges.isEmpty():
            roots = components_of(edges.select("node", "other").union(roots))
        remaining = unresolved.filter(col("members") > depth).drop(
            "root", "members", "strays", "stray"
        )
        if remaining.isEmpty():
            return roots
        postings = with_roots(remaining, roots)
        searched_depth = depth
        depth = depth * _DEPTH_GROWTH


def _verify_pairs(
    pairs: DataFrame, candidate_sets: DataFrame, percent: int
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold.

    All near-duplicates of a text have the same representative as ``other``, so hot keys are salted across tasks.
    """

    def explode_fragments(df: DataFrame) -> DataFrame:
        segments = df.withColumn("segment", explode("segments")).drop("segments")
        return segments.withColumn(
            "fragment", shiftright(col("segment")[0], FRAGMENT_SHIFT)
        )

    sets = candidate_sets.select("node", "size", "segments")
    left = explode_fragments(pairs.join(sets, "node"))
    right_keys = pairs.select("other").distinct()
    right = explode_fragments(
        sets.withColumnRenamed("node", "other").join(right_keys, "other", "left_semi")
    )
    right = right.withColumnsRenamed({"size": "other_size", "segment": "other_segment"})
    joined = SkewedKeys(pairs, "other").join(
        left, right, salt_by=["node"], and_on=["fragment"]
    )
    partial_overlaps = joined.select(
        "node",
        "other",
        (col("size") + col("other_size")).alias("sizes"),
        size(array_intersect("segment", "other_segment")).alias("partial"),
    )
    overlaps = partial_overlaps.groupBy("node", "other", "sizes").agg(
        F.sum("partial").alias("overlap")
    )
    return overlaps.filter(
        _meets_jaccard_threshold(col("overlap"), col("sizes"), percent)
    )


def _pair_with_likely_matches(candidate_sets: DataFrame) -> DataFrame:
    """Pair each set with the most frequent representative of its posting lists, excluding itself.

    A list's representative (``leader``) is its least modified copy: the set with the fewest unshared shingles.
    """
    postings = candidate_sets.select(
        "node", "private", explode("prefix").alias("shingle")
    )
    leaders = with_group_aggregate(
        postings, "leader", F.min, struct("private", "node"), "shingle", salt_by="node"
    )
    votes = (
        leaders.select("node", col("leader.node").alias("other"))
        .filter("node != other")
        .groupBy("node", "other")
    )
    return (
        votes.count()
        .groupBy("node")
        .agg(F.max(struct("count", "other"))["other"].alias("other"))
    )


def _prefix_postings(candidate_sets: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``, with the ``previous`` shingle and the set size from there (``rest``)."""
    return candidate_sets.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).select(
        *("shingle", "node", "root", "size", "private", "sketch"),
        (col("size") - col("private") - col("place")).alias("rest"),
        get("prefix", col("place") - 1).alias("previous"),
    )


def _cross_component_postings(postings: DataFrame, searched_depth: int) -> DataFrame:
    """Keep the posting lists that span multiple components and have more than ``searched_depth`` members.

    ``stray`` flags the postings outside the largest component of their list.
    """
    list_stats = (
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "root")).alias("largest"),
        )
        .filter(col("members") > greatest("largest.count", lit(searched_depth)))
    )
    unresolved = join_null_safe(postings, list_stats, ["shingle"])
    unresolved = unresolved.withColumn("strays", col("members") - col("largest.count"))
    return unresolved.withColumn("stray", col("root") != col("largest.root")).drop(
        "largest"
    )


def _generate_candidate_pairs(
    postings: DataFrame, percent: int, depth: int
) -> DataFrame:
    """Pair each posting flagged ``stray`` with about ``depth`` members of its list, pruning by overlap upper bounds.

    Both sides are hashed into bands and each pair of bands is joined as a tile, so long lists are split across tasks.
    """

    def hash_slot(count_col: str) -> Column:
        return pmod(xxhash64("shingle", "node"), col(count_col))

    def to_band(slot: Column) -> Column:
        return floor(slot / _TILE_SIDE)

    def explode_bands(num_slots: Column) -> Column:
        return explode(sequence(lit(0), to_band(num_slots - 1)))

    members = postings.filter(hash_slot("members") < depth).withColumn(
        "member_band", to_band(hash_slot("members"))
    )
    members = members.withColumn("stray_band", explode_bands(col("strays")))
    probes = postings.filter("stray").withColumn(
        "stray_band", to_band(hash_slot("strays"))
    )
    probes = probes.withColumn(
        "member_band", explode_bands(least("members", lit(depth)))
    )
    joined = spread(probes, *_TILE).alias("a").join(members.alias("b"), _TILE)

    total_size = col("a.size") + col("b.size")
    hamming_dist = sum(
        bit_count(col("a.sketch")[i].bitwiseXOR(col("b.sketch")[i]))
        for i in range(SKETCH_WORDS)
    )
    min_symmetric_diff = col("a.private") + col("b.private") + hamming_dist
    # Evaluate each pair at its first shared shingle, where the remaining shingles still contain the entire overlap.
    already_paired = coalesce(col("a.previous") == col("b.previous"), lit(False))
    candidates = joined.filter(
        (col("a.root") != col("b.root"))
        & ~already_paired
        & _meets_jaccard_threshold(least("a.rest", "b.rest"), total_size, percent)
        & _meets_jaccard_threshold(
            (total_size - min_symmetric_diff) / 2, total_size, percent
        )
    )
    endpoints = greatest("a.node", "b.node").alias("node"), least(
        "a.node", "b.node"
    ).alias("other")
    return candidates.select(*endpoints).distinct()


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)
