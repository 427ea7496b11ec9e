"""Find pairs and groups of near-duplicate documents with an exact Jaccard join on word shingles.

With all sets in one global order, rarest shingle first, two similar sets share at least two
shingles in their prefixes. Such pairs are found by a size-aware join (Deng, Tao and Li, "Overlap
Set Similarity Joins with Theoretical Guarantees", 2018). Light sets, with short prefixes, enumerate
their two-shingle subsets and use them as join keys. Heavy sets scan the inverted lists of their
shingles and count the hits. The size boundary between the two minimizes the estimated cost.

For grouping, the join runs twice, as described in `linking`: first against the leader of each list
or subset, then against all sets not yet in the same component. Each pass chooses its own boundary.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.logic import let
from tillstream.llm import linking
from tillstream.llm.components import with_components
from tillstream.llm.frames import (
    DOCUMENT_KEY,
    Store,
    select_keyed_texts,
    scratch_tables,
    join_document_results,
)
from tillstream.llm.shingles import build_shingle_sets
from tillstream.operators.joins import join_summary
from tillstream.storage import materialize

# Maximum prefix length considered as a boundary. Longer prefixes have too many subsets to be light.
_MAX_BOUNDARY = 256
_SET_COLUMNS = ("typicality", "node", "size")


def group_near_duplicates(
    docs: DataFrame, words: int = 5, min_percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `component_size` to each document.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's set holds its
    distinct shingles of `words` tokens, or all its tokens as one shingle if there are fewer. Two
    documents are linked if their intersection is at least `min_percent` of their union.
    `component_id` is the smallest `doc_id` in the connected component, and `component_size` is its
    document count. `boundary` sets the maximum light prefix length and affects only performance.

    A null text or one without words has an empty set and forms a singleton component. Rows with a
    null id are excluded from matching and get nulls. Duplicate rows count as one document and get
    the same result; different texts with one id are different documents. Texts are never truncated.
    """

    def is_similar(left: Column, right: Column) -> Column:
        return _jaccard_similarity(left, right, min_percent).isNotNull()

    with scratch_tables(docs.sparkSession) as store:
        doc_sets, distinct_sets, postings = _build_index(
            docs, words, min_percent, store
        )

        def find_remaining_pairs(components: DataFrame) -> DataFrame:
            mixed_postings = linking.filter_mixed_buckets(
                with_components(postings, components)
            )
            return _find_cross_component_candidates(mixed_postings, boundary, store)

        leader_pairs = _find_leader_candidates(postings, boundary, store)
        components = linking.connect(
            leader_pairs, find_remaining_pairs, distinct_sets, is_similar, store
        )
        memberships = materialize(_get_memberships(doc_sets, components))

    def build_columns(membership: Column) -> dict[str, Column]:
        values = {
            "n_shingles": coalesce(membership["size"], lit(0)),
            "component_id": coalesce(membership["first"], "doc_id"),
            "component_size": coalesce(membership["members"], lit(1)),
        }
        return {
            name: when(col("doc_id").isNotNull(), value)
            for name, value in values.items()
        }

    return join_document_results(docs, memberships, build_columns)


def find_similar_pairs(
    docs: DataFrame, words: int = 5, min_percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Return each similar pair as a `doc_id`, a greater `other_id` and their Jaccard `similarity`.

    Documents with identical sets are represented by the smallest id. It is paired with each of the
    others at a similarity of 1, and only it is paired with other sets. A cluster of near-duplicates
    yields quadratically many pairs; `group_near_duplicates` avoids enumerating them, and handles
    edge cases the same way.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_sets, distinct_sets, postings = _build_index(
            docs, words, min_percent, store
        )
        mixed_postings = linking.filter_mixed_buckets(
            postings.withColumn("component", col("node"))
        )
        candidates = linking.to_canonical_edges(
            _find_cross_component_candidates(mixed_postings, boundary, store)
        )
        id_columns = "one.representative", "other.representative"
        scored_pairs = linking.with_contents(candidates, distinct_sets).select(
            least(*id_columns),
            greatest(*id_columns),
            _jaccard_similarity(col("one"), col("other"), min_percent),
        )
        identical_pairs = doc_sets.join(distinct_sets, "node").select(
            "representative", "doc_id", lit(1.0)
        )
        pairs = scored_pairs.union(identical_pairs.distinct()).toDF(
            "doc_id", "other_id", "similarity"
        )
        return materialize(pairs.dropna().filter(col("doc_id") < col("other_id")))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the prefix `length` cutoff at which subset enumeration saves most over `scan` cost."""
    length = col("length")
    savings = dict(
        prefixes.filter(length <= _MAX_BOUNDARY)
        .groupBy(length)
        .agg(F.sum(col("scan") - length * (length - 1) / 2))
        .collect()
    )
    cumulative_savings = list(
        accumulate(savings.get(length, 0) for length in range(_MAX_BOUNDARY + 1))
    )
    return cumulative_savings.index(max(cumulative_savings))


def _build_index(
    docs: DataFrame, words: int, min_percent: int, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's shingle set, the distinct sets that may match, and their postings."""
    if not 50 < min_percent <= 100:
        raise ValueError("The similarity must be over 50 and at most 100 percent")
    doc_sets = store(
        build_shingle_sets(select_keyed_texts(docs), words, min_percent, store)
    )
    set_attributes = [
        first(name).alias(name) for name in ("size", "typicality", "shared")
    ]
    by_set = doc_sets.dropna(subset="node").groupBy("node")
    distinct_sets = store(
        by_set.agg(*set_attributes, F.min("doc_id").alias("representative"))
    )
    return (
        doc_sets,
        distinct_sets,
        store(_build_prefix_postings(distinct_sets, min_percent)),
    )


def _jaccard_similarity(left: Column, right: Column, min_percent: int) -> Column:
    """Return the Jaccard similarity of two different sets, or null if below `min_percent`."""

    def compute_similarity(intersection: Column) -> Column:
        union = left["size"] + right["size"] - intersection
        return when(100 * intersection >= min_percent * union, intersection / union)

    return let(
        F.size(array_intersect(left["shared"], right["shared"])).cast("long"),
        compute_similarity,
    )


def _build_prefix_postings(distinct_sets: DataFrame, min_percent: int) -> DataFrame:
    """Build the inverted index of the prefixes, with the shingle as the `bucket`.

    `reach` is the maximum size of a matching set for which this shingle can be one of the first two
    in common. Postings that cannot match any other set in their list are pruned.
    """
    num_shared = F.size("shared").cast("long")
    size = col("size")
    prefix_length = num_shared - ceil(size * min_percent / 100) + 2
    max_overlap = col("n_shared") - greatest(col("place") - 1, lit(0))
    max_match_size = floor(max_overlap * (100 + min_percent) / min_percent) - size
    prefix = posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
        "place", "bucket"
    )
    postings = (
        distinct_sets.withColumn("n_shared", num_shared)
        .select(*_SET_COLUMNS, "n_shared", prefix)
        .select("bucket", *_SET_COLUMNS, max_match_size.alias("reach"))
    )
    bucket_stats = postings.groupBy("bucket").agg(
        count("*").alias("sets"),
        F.min(size).alias("least"),
        F.max("reach").alias("most"),
    )
    return (
        join_summary(postings, bucket_stats.filter(col("sets") > 1), "bucket")
        .filter((col("reach") >= col("least")) & (size <= col("most")))
        .select(postings.columns)
    )


def _find_leader_candidates(
    postings: DataFrame, boundary: int | None, store: Store
) -> DataFrame:
    # A scan costs two operations: looking up the list's leader and counting the hit.
    subsets, inverted_lists = _split_by_size(
        postings, _SET_COLUMNS, lit(2), boundary, store
    )
    hits = linking.pair_with_leaders(inverted_lists).filter(
        col("one.heavy") | col("other.heavy")
    )
    return _merge_candidates(linking.pair_with_leaders(subsets), hits)


def _find_cross_component_candidates(
    postings: DataFrame, boundary: int | None, store: Store
) -> DataFrame:
    keys = (*_SET_COLUMNS, "component")
    subsets, inverted_lists = _split_by_size(
        postings, keys, col("rivals") + 1, boundary, store
    )
    subsets = store(linking.filter_mixed_buckets(subsets))
    hits = linking.pair_across_components(
        inverted_lists.filter("heavy"), inverted_lists
    )
    return _merge_candidates(
        linking.pair_across_components(subsets.filter("stray"), subsets), hits
    )


def _split_by_size(
    postings: DataFrame,
    keys: tuple[str, ...],
    scan_cost: Column,
    boundary: int | None,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return the light sets' subsets as bucket entries, and all postings with a `heavy` set flag.

    `keys` are the columns that describe the set, and `scan_cost` is the cost of scanning a
    posting's inverted list.
    """
    prefixes = store(
        postings.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(*postings.drop(*keys).columns))).alias(
                "prefix"
            ),
            count("*").cast("int").alias("length"),
            F.sum(scan_cost).alias("scan"),
        )
        .filter(col("length") >= 2)
    )
    is_heavy = col("length") > (
        choose_size_boundary(prefixes) if boundary is None else boundary
    )
    subsets = (
        prefixes.filter(~is_heavy)
        .select("*", posexplode("prefix").alias("place", "first"))
        .withColumn(
            "second", explode(F.slice("prefix", col("place") + 2, col("length")))
        )
        .select(
            xxhash64("first.bucket", "second.bucket").alias("bucket"),
            *keys,
            least("first.reach", "second.reach").alias("reach"),
        )
    )
    return subsets, prefixes.select(*keys, is_heavy.alias("heavy"), inline("prefix"))


def _merge_candidates(subset_pairs: DataFrame, list_hits: DataFrame) -> DataFrame:
    """Return pairs that pass the size filter and share a subset or at least two inverted lists."""
    size_filter = expr("one.size <= other.reach and other.size <= one.reach")
    endpoints = [struct(f"{side}.node").alias(side) for side in ("one", "other")]
    list_pairs = (
        list_hits.filter(size_filter)
        .groupBy(*endpoints)
        .count()
        .filter(col("count") >= 2)
    )
    return (
        subset_pairs.filter(size_filter)
        .select(*endpoints)
        .union(list_pairs.drop("count"))
    )


def _get_memberships(doc_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each document's set `size` and, if it may have matches, its component statistics.

    `first` is the component's smallest `doc_id`, and `members` is its document count.
    """
    documents = doc_sets.select(*DOCUMENT_KEY, "size", "node").distinct()
    labelled = with_components(documents.dropna(subset="node"), components)
    component_stats = labelled.groupBy("component").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    return (
        join_summary(labelled, component_stats, "component")
        .unionByName(documents.filter(col("node").isNull()), allowMissingColumns=True)
        .drop("node", "component")
    )
