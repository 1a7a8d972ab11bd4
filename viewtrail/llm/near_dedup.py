"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate graphs.

Documents with identical shingle sets are deduplicated first. Each bucket then pairs its members
with one centre, so n members yield n - 1 candidate pairs, each verified on the full shingle sets.

A star can miss two members that are similar to each other but not to its centre. Buckets are never
capped; members of those that still span several components are resolved exactly. Prefix filtering
re-buckets them by their rarest shingles, one of which similar sets must share (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). This separates texts that share
only a template or a passage. The new buckets also get stars, centred on members outside their
largest component, until no such members remain. In this stage a pair becomes a candidate at most
once, and only if it passes a filter on its 64-byte parity bitmaps.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewtrail.llm.common import (
    document_key,
    pack_rows,
    checkpoint_and_cleanup,
    exclude_documents,
)
from viewtrail.llm.minhash import MinHash, min_symmetric_difference
from viewtrail.operators.components import connected_components
from viewtrail.operators.joins import join_aggregate

CENTRE_GROWTH = 16
CENTRES_PER_TILE = 4096


def find_groups(
    documents: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group documents by linking those whose shingle Jaccard similarity is at least `threshold`.

    Returns each row's `document` key, `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `kept` (whether that id is its own). Rows with a null id or no words
    are never linked and always kept. Duplicate rows get identical results, and different texts with
    the same id are linked separately. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(document_key().alias("node"), "text")
    sketches = texts.select("node", minhash.sketch("text").alias("sketch"))
    sketches = checkpoint_and_cleanup(sketches.select("node", "sketch.*"))
    is_linkable = col("node.doc_id").isNotNull() & (col("size") > 0)
    representatives = sketches.filter(is_linkable).groupBy("digest")
    representatives = representatives.agg(
        F.min(struct("node", "buckets")).alias("leader")
    )
    representatives = checkpoint_and_cleanup(
        representatives.select("digest", "leader.*")
    )

    components = _find_components(
        representatives, texts, Fraction(str(threshold)), minhash
    )
    digest_components = representatives.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("component")
    )
    rows = sketches.select(
        "node", "size", when(is_linkable, col("digest")).alias("digest")
    )
    component_id = coalesce("component.doc_id", "node.doc_id")
    return rows.join(digest_components, "digest", "left").select(
        col("node").alias("document"),
        "node.doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `find_groups` keeps, unchanged but deduplicated by id and text.

    `originals` holds the stored `text` of a `document` before it was shortened. The document is
    also dropped if that text links it to a lower id, so a shortened duplicate cannot look unique.
    """
    versions = documents.select(document_key().alias("document"), "text")
    versions = versions.unionByName(originals) if originals else versions
    groups = find_groups(versions.select("document.doc_id", "text"), threshold, minhash)
    if originals:
        key_map = originals.select(
            col("document").alias("remnant"), "document.doc_id", "text"
        )
        key_map = key_map.select("remnant", document_key().alias("document"))
        duplicates = (
            groups.filter("NOT kept")
            .join(key_map, "document")
            .select("remnant", "kept")
        )
        groups = groups.select("document", "kept").union(duplicates)
    flagged = groups.groupBy("document").agg(
        every("kept").alias("kept"), count("*").alias("n")
    )
    flagged = checkpoint_and_cleanup(flagged.filter("NOT kept OR n > 1"))
    unique_docs = exclude_documents(documents, flagged.select("document"))
    repeated_keys = flagged.filter("kept").select("document")
    if repeated_keys.isEmpty():
        return unique_docs
    deduped = (
        pack_rows(documents)
        .join(repeated_keys, "document", "left_semi")
        .dropDuplicates(["document"])
    )
    return unique_docs.union(deduped.select("row.*"))


def _find_components(
    representatives: DataFrame, texts: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Label each representative `node` with the minimum node of its connected `component`.

    Only ids that share a bucket with another id are included. For the rest, links within one id,
    such as from a shortened text to its original, cannot reach a lower id, so their texts are
    never fetched.
    """
    entries = representatives.select("node", explode("buckets").alias("bucket"))
    has_multiple_ids = (F.min("node.doc_id") != F.max("node.doc_id")).alias("is_mixed")
    bucket_stats = (
        entries.groupBy("bucket")
        .agg(count("*").alias("crowd"), has_multiple_ids)
        .filter("crowd > 1")
    )
    members = checkpoint_and_cleanup(join_aggregate(entries, bucket_stats, "bucket"))
    colliding_ids = members.filter("is_mixed").select("node.doc_id").distinct()
    nodes = (
        members.groupBy("node")
        .agg(F.sum("crowd").alias("company"))
        .select("*", "node.doc_id")
    )
    nodes = checkpoint_and_cleanup(
        join_aggregate(nodes, colliding_ids, "doc_id", "left_semi").drop("doc_id")
    )
    texts = checkpoint_and_cleanup(
        texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return _confirm(candidates, texts, threshold, minhash)

    star_edges = checkpoint_and_cleanup(_build_initial_stars(members, nodes))
    components = nodes.select("node", col("node").alias("component"))
    candidates = star_edges.selectExpr(
        "node", "centre", "node AS low", "centre AS high"
    )
    components = _merge_components(components, verify_pairs(candidates.distinct()))

    unresolved = _find_unresolved_buckets(
        star_edges.select("bucket", "node"), components
    )
    unresolved = checkpoint_and_cleanup(unresolved.select("node").distinct())
    if unresolved.isEmpty():
        return components
    members = _bucket_by_rare_shingles(
        texts.join(unresolved, "node"), threshold, minhash
    )
    return _resolve_remaining_buckets(
        members, components, star_edges, threshold, verify_pairs
    )


def _build_initial_stars(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each bucket's members with its `centre`, the one with the largest total bucket size.

    The centre is usually the text that the others were copied from, and the same in every band.
    """
    centre = F.max(struct("company", "node"))["node"].alias("centre")
    centres = members.join(nodes, "node").groupBy("bucket").agg(centre)
    return join_aggregate(members, centres, "bucket").filter("node != centre")


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds each bucket's `largest` component and the number of members outside it (`outsiders`).
    """
    members = checkpoint_and_cleanup(members.join(components, "node"))
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest, (F.sum("count") - F.max("count")).alias("outsiders"))
        .filter("outsiders > 0")
    )
    return join_aggregate(members, unresolved_buckets, "bucket")


def _bucket_by_rare_shingles(
    texts: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Assign each `node` a `bucket` per shingle that could be the rarest it shares with a match.

    If s of its n shingles are at least that frequent, it can meet threshold t with a set of size m
    only if s >= t * (n + m - s). `reach` is the largest such m. A node stays in a bucket only if
    some member's size is within that limit.
    """
    hashed = texts.select("node", minhash.hashed_set("text").alias("hashed"))
    hashed = checkpoint_and_cleanup(hashed.select("node", "hashed.*"))
    shingles = hashed.selectExpr("node", "size(hashes) AS size", "hashes")
    shingles = shingles.select("node", "size", explode("hashes").alias("bucket"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    num, denom = threshold.as_integer_ratio()
    members = checkpoint_and_cleanup(
        join_aggregate(
            shingles, shingles.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        .withColumn("shared", row_number().over(frequency_window).cast("decimal(19)"))
        .filter(col("shared") * denom >= col("size").cast("decimal(19)") * num)
        .selectExpr(
            "bucket",
            "node",
            "size",
            f"shared * {num + denom} DIV {num} - size AS reach",
        )
    )
    size_bounds = members.groupBy(
        col("bucket").alias("at"), col("size").alias("their_size")
    )
    size_bounds = size_bounds.agg(F.max("reach").alias("their_reach"))
    is_compatible = expr("bucket = at AND their_size <= reach AND size <= their_reach")
    return members.join(size_bounds, is_compatible, "left_semi").join(
        hashed.drop("hashes"), "node"
    )


def _resolve_remaining_buckets(
    members: DataFrame,
    components: DataFrame,
    star_edges: DataFrame,
    threshold: Fraction,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge components until no bucket has unchecked members outside its largest component.

    Each round samples a larger batch of these as centres, verifies their pairs and removes them.
    """
    pair = array(least("node", "centre"), greatest("node", "centre")).alias("pair")
    seen_pairs = star_edges.select(pair)
    centres_per_bucket = CENTRE_GROWTH
    while True:
        unresolved = checkpoint_and_cleanup(
            _find_unresolved_buckets(members, components)
        )
        is_sampled = pmod(xxhash64("node"), col("outsiders")) < centres_per_bucket
        unresolved = unresolved.withColumn(
            "is_centre", expr("component != largest") & is_sampled
        )
        candidates = _find_candidate_pairs(
            unresolved, centres_per_bucket, threshold
        ).select("*", pair)
        candidates = checkpoint_and_cleanup(
            candidates.dropDuplicates(["pair"]).join(seen_pairs, "pair", "left_anti")
        )
        if not candidates.isEmpty():
            components = _merge_components(components, verify_pairs(candidates))
            seen_pairs = seen_pairs.union(candidates.select("pair"))
        remaining = unresolved.filter("NOT is_centre")
        if remaining.filter("component != largest").isEmpty():
            return components
        members = remaining.select(*members.columns)
        centres_per_bucket *= CENTRE_GROWTH


def _find_candidate_pairs(
    members: DataFrame, n_centres: int, threshold: Fraction
) -> DataFrame:
    """Return the (`node`, `centre`) pairs in each bucket that pass the size and bitmap filters.

    A bucket with many centres is split into tiles of centres, which run in separate tasks.
    """
    n_tiles = ceil(least("outsiders", lit(n_centres)) / CENTRES_PER_TILE)
    centre = struct("node", "size", "reach", "parity", "component").alias("centre")
    tile = pmod(F.hash("node"), n_tiles).alias("tile")
    num, denom = threshold.as_integer_ratio()
    min_difference = min_symmetric_difference(col("parity"), col("centre.parity"))
    max_allowed = ceil(
        (col("size") + col("centre.size")) * ((denom - num) / (denom + num))
    )
    return (
        members.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        .join(
            members.filter("is_centre").select("bucket", tile, centre),
            ["bucket", "tile"],
        )
        .filter(
            "component != centre.component AND (NOT is_centre OR centre.node < node)"
        )
        .filter("size <= centre.reach AND centre.size <= reach")
        .filter(min_difference <= max_allowed)
        .selectExpr(
            "node",
            "centre.node AS centre",
            "component AS low",
            "centre.component AS high",
        )
    )


def _confirm(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Return component links (`low`, `high`) for candidates that pass an exact Jaccard check."""
    overlap = minhash.overlap("text", "centre_text")
    num, denom = threshold.as_integer_ratio()
    return checkpoint_and_cleanup(
        candidates.join(
            texts.selectExpr("node AS centre", "text AS centre_text"), "centre"
        )
        .join(texts, "node")
        .filter(overlap["intersection"] * denom >= overlap["union"] * num)
        .select("low", "high")
    )


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the `components` that are connected by `links`."""
    if links.isEmpty():
        return components
    new_labels = connected_components(links).selectExpr(
        "node AS component", "component AS merged"
    )
    merged = components.join(new_labels, "component", "left")
    return checkpoint_and_cleanup(
        merged.select("node", coalesce("merged", "component").alias("component"))
    )
