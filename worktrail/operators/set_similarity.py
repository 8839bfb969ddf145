"""Nearest-neighbour search over sets, with a minimum Jaccard similarity of 1/2.

The input has one row per ``owner`` and ``item``. Identical sets are matched with each other and
deduplicated before the search. Each set's items are sorted by ascending frequency. Two similar
sets have their first two common items in roughly the first half of both, and the two search passes
rely on this prefix property.

The first pass (sorted neighbourhood) cheaply finds a good match for most sets. Each set is indexed
by pairs of nearby items. Within each pair, sets are sorted by the items that follow it, and each is
compared with its closest neighbours in that order and with the smallest set.

The second pass (prefix filtering) makes the result exact. Each set is indexed by every possible
prefix of its intersection with a similar set, and compared with all sets under that prefix that
could beat its current match. Candidates are pruned only by upper bounds on the similarity, so the
first pass affects the cost but never the reported similarity. Dissimilar sets that share their
rarest items take time quadratic in their number, distributed over all tasks.

Both passes shuffle index postings, whose count scales with the number of items, and generate pairs
only within a task. Owners are encoded as order-preserving numeric IDs and decoded at the end.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from worktrail.functions.columns import integer_divide
from worktrail.operators.ranking import first_per_group
from worktrail.operators.sequences import Sequences, group_min, rows_before
from worktrail.operators.skew import (
    SkewedGroups,
    lookup,
    repartition_by_keys,
    shuffle_partitions,
    with_group_totals,
)
from worktrail.sources.scratch import materialize

_MIN_SIMILARITY = 0.5
# Maximum distance between the positions of a pair's two items in the first pass.
_MAX_GAP = 4
_SORT_KEY_ITEMS = 3
_NEIGHBOURS = 8
# Sets up to these sizes inline their items in each posting and are scored without another join.
# The second pass emits more postings per set, so inlining costs more there.
_FIRST_PASS_MAX_INLINE_SIZE = 32
_SECOND_PASS_MAX_INLINE_SIZE = 9
# With its inline items and candidate pairs, a posting costs a task as much as several plain rows.
_POSTING_WEIGHT = 4
# Neighbours are selected within chunks of this many sets, small enough for a single task.
_STRETCH = 10_000
# In the second pass, larger sets search by single items, since they have too many pairs.
_MAX_PAIRED_SIZE = 32
# A prefix with more sets than this is heavy: its postings are stored in blocks and its join salted.
_CROWD = 2_000
_CROWD_SAMPLE = 0.01


def _build_ordered_sets(
    members: DataFrame, sizes: DataFrame, owner_groups: SkewedGroups
) -> DataFrame:
    """Return each numeric ``owner`` ID with its ``items``, sorted by ascending frequency.

    The largest set is excluded if no other is at least half its size. It cannot have a match in
    that case, and it may belong to a placeholder owner and be too large for one row.
    """
    second_largest_size = (
        sizes.orderBy(desc("size")).limit(2).select(F.min("size")).scalar()
    )
    eligible_owners = sizes.where(col("size") <= 2 * second_largest_size).select(
        "owner", "number"
    )
    item_counts = materialize(members.groupBy("item").count())
    item_groups = SkewedGroups.from_counts(item_counts, "item", size="count")
    members_with_counts = owner_groups.lookup(
        item_groups.lookup(members, item_counts), eligible_owners
    )
    sorted_members = replace(
        Sequences.of(members_with_counts, owner_groups, ["count", "item"]),
        keys=["owner", "number"],
    )
    return sorted_members.gather("item").drop("owner").toDF("owner", "items")


def _bitmask(items_col: str) -> Column:
    """Build a 64-bit mask in which each hashed item of ``items_col`` sets one bit."""

    def set_bit(mask: Column, item: Column) -> Column:
        bit_index = item.bitwiseAND(63).cast("int")
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    return aggregate(items_col, lit(0).cast("long"), set_bit)


def _overlap_upper_bound(
    total_size: Column, mask: Column, other_mask: Column
) -> Column:
    """Bound the intersection size: each differing bit implies a distinct item in only one set."""
    return integer_divide(total_size - bit_count(mask.bitwiseXOR(other_mask)), 2)


def _inline_items(max_size: int) -> Column:
    return when(F.size("items") <= max_size, col("items")).alias("items")


def _jaccard_similarity(overlap: Column, total_size: Column) -> Column:
    return overlap / (total_size - overlap)


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "owner", "partner", "partner", "owner")
    return pairs.select(both_directions.alias("owner", "partner"), "similarity")


def _select_best_pairs(pairs: DataFrame, *extra_keys: str) -> DataFrame:
    return first_per_group(
        pairs, ["owner", *extra_keys], [desc("similarity"), "partner"]
    )


def _select_best_or_unscored_pairs(pairs: DataFrame) -> DataFrame:
    """Keep each owner's best pair meeting the threshold, plus all with a null ``similarity``."""
    candidates = pairs.where(coalesce(col("similarity") >= _MIN_SIMILARITY, lit(True)))
    unscored_partner = when(col("similarity").isNull(), col("partner"))
    return _select_best_pairs(
        candidates.withColumn("open_partner", unscored_partner), "open_partner"
    ).drop("open_partner")


def _index_by_item_pair(prefix_items: DataFrame) -> DataFrame:
    """Index each ``set`` by (``item``, ``second``), with the following items in ``further``."""
    gap = col("gap")
    return prefix_items.withColumn("gap", explode(sequence(lit(1), "n_pairs"))).select(
        "item",
        get("ahead", gap - 1).alias("second"),
        F.slice("ahead", gap + 1, _SORT_KEY_ITEMS).alias("further"),
        "set",
    )


def _sort_within_item_pairs(sets: DataFrame) -> Sequences:
    """Group sets by pairs of nearby items, sorted by the items that follow the pair.

    A set is shuffled once for all pairs that begin with the same item, unless an item is heavy.
    """
    first_pos, size = col("first"), F.size("items")
    prefix_length = integer_divide(size, 2).cast("int") + 1
    set_summary = struct(
        size.alias("size"),
        xxhash64("items").alias("digest"),
        "owner",
        _bitmask("items").alias("mask"),
        _inline_items(_FIRST_PASS_MAX_INLINE_SIZE),
    )
    prefix_items = (
        sets.withColumn("set", set_summary)
        .select(
            "*", posexplode(F.slice("items", 1, prefix_length)).alias("first", "item")
        )
        .select(
            "item",
            "set",
            F.slice("items", first_pos + 2, _MAX_GAP + _SORT_KEY_ITEMS).alias("ahead"),
            least(prefix_length - first_pos, lit(_MAX_GAP)).alias("n_pairs"),
        )
    )
    pair_keys = ("item", "second")
    order_by = ("further", "set")
    item_groups = SkewedGroups.probe(prefix_items, "item")
    if not item_groups.heavy:
        return Sequences(
            pair_keys,
            order_by,
            _index_by_item_pair(item_groups.light(prefix_items, _POSTING_WEIGHT)),
        )
    postings = _index_by_item_pair(prefix_items)
    pair_groups = SkewedGroups.probe(postings, *pair_keys)
    light_df = pair_groups.light(postings, _POSTING_WEIGHT)
    return replace(Sequences.of(postings, pair_groups, order_by), light=light_df)


def _find_neighbour_candidates(sets: DataFrame) -> DataFrame:
    """Return each ``owner`` with its best ``partner`` among the neighbours scored inline.

    Pairs that are too large to score inline but could be similar get a null ``similarity``.
    """
    sorted_postings = _sort_within_item_pairs(sets)
    chunk_id = integer_divide(col("place"), _STRETCH)
    chunk_window = Window.partitionBy(*sorted_postings.keys, chunk_id).orderBy("place")
    preceding_sets = (lag("set", n + 1).over(chunk_window) for n in range(_NEIGHBOURS))
    left, right = col("set"), col("other")
    total_size = left["size"] + right["size"]
    max_similarity = _jaccard_similarity(
        _overlap_upper_bound(total_size, left["mask"], right["mask"]), total_size
    )
    overlap = array_size(array_intersect(left["items"], right["items"]))
    pairs = (
        sorted_postings.annotate(place=rows_before(), smallest=group_min(left))
        .rows()
        .withColumn("near", array(*preceding_sets, "smallest"))
        .select(left, explode_outer("near").alias("other"))
        .where(
            (left.owner != right.owner)
            & right["size"].between(left["size"] / 2, 2 * left["size"])
        )
        .where(max_similarity >= _MIN_SIMILARITY)
        .select(left.owner, right.owner, _jaccard_similarity(overlap, total_size))
        .toDF("owner", "partner", "similarity")
    )
    return _select_best_or_unscored_pairs(_symmetrise_pairs(pairs))


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Index each set by every prefix: the first one or two items it may share with a similar set.

    ``opening`` is the prefix hash and ``reach`` is the maximum overlap given that prefix. A set
    queries the index either by pairs or by single items (flagged by ``searches``), and is indexed
    by each prefix type that a set of half to twice its size queries. Sets of one or two items may
    share only one, which is paired with the null past the end of the array.
    """
    first_pos = col("first")
    second_pos = col("second")
    size = col("size")
    half_size = integer_divide(size, 2).cast("int")
    prefix_items = sets.withColumns(
        {"size": F.size("items"), "mask": _bitmask("items")}
    ).select("*", posexplode(F.slice("items", 1, half_size + 1)).alias("first", "item"))
    posting_cols = [
        "owner",
        "size",
        "mask",
        "found",
        _inline_items(_SECOND_PASS_MAX_INLINE_SIZE),
    ]
    item_postings = prefix_items.where(2 * size > _MAX_PAIRED_SIZE).select(
        *posting_cols,
        xxhash64("item").alias("opening"),
        (size - first_pos).alias("reach"),
        (size > _MAX_PAIRED_SIZE).alias("searches"),
    )
    pair_postings = (
        prefix_items.where(size <= 2 * _MAX_PAIRED_SIZE)
        .withColumn("second", explode(sequence(first_pos + 1, half_size + 1)))
        .select(
            *posting_cols,
            xxhash64("item", get("items", second_pos)).alias("opening"),
            (size - second_pos + 1).alias("reach"),
            (size <= _MAX_PAIRED_SIZE).alias("searches"),
        )
    )
    return item_postings.union(pair_postings)


def _could_improve(overlap: Column, other_size: Column) -> Column:
    """Check whether ``overlap`` would meet the threshold and beat the similarity in ``found``."""
    similarity = _jaccard_similarity(overlap, col("size") + other_size)
    return (similarity >= _MIN_SIMILARITY) & (similarity > col("found"))


def _with_blocks(postings: DataFrame) -> tuple[DataFrame, float]:
    """Return the postings with the ``n_blocks`` their prefix needs, and their estimated count."""
    sample = materialize(postings.select("opening").sample(_CROWD_SAMPLE, seed=0))
    n_blocks = ceil(count("*") / (_CROWD_SAMPLE * _CROWD)).alias("n_blocks")
    heavy_prefixes = materialize(
        sample.groupBy("opening").agg(n_blocks).where(col("n_blocks") > 1)
    )
    n_postings = sample.count() / _CROWD_SAMPLE
    return (
        postings.join(heavy_prefixes, "opening", "left").fillna(1, "n_blocks"),
        n_postings,
    )


def _find_prefix_candidates(sets: DataFrame) -> DataFrame:
    """Like ``_find_neighbour_candidates``, but search all sets that could improve on ``found``.

    Sets with the same prefix, size and maximum overlap are grouped into blocks, each of which is
    either pruned as a whole or scanned. Queries on a heavy prefix are salted, with at most one salt
    per shuffle partition, and its blocks are replicated for each salt. This distributes a heavy
    prefix at a bounded replication cost.
    """
    size = col("size")
    other_size = col("other_size")
    max_overlap = col("reach")
    postings, n_postings = _with_blocks(_build_prefix_index(sets))
    n_salts = least("n_blocks", lit(shuffle_partitions(sets.sparkSession)))
    owner_hash = xxhash64("owner")

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.withColumn("part", salt).withColumn(
            "venue", xxhash64("opening", "part")
        )
        return repartition_by_keys(salted_df, "venue", n_rows=n_postings)

    blocks = (
        repartition_with_salt(postings, explode(sequence(lit(0), n_salts - 1)))
        .withColumnsRenamed({"size": "other_size", "reach": "other_reach"})
        .groupBy("venue", "other_size", "other_reach", pmod(owner_hash, "n_blocks"))
        .agg(collect_list(struct("owner", "mask", "items")).alias("others"))
    )
    queries = postings.where(col("searches") & _could_improve(max_overlap, max_overlap))
    mask_overlap_bound = _overlap_upper_bound(
        size + other_size, col("mask"), col("other.mask")
    )
    overlap = array_size(array_intersect("items", "other.items"))
    return _select_best_or_unscored_pairs(
        repartition_with_salt(queries, pmod(owner_hash, n_salts))
        # Prevent a broadcast join: Spark estimates the postings to be as small as the sets.
        .join(blocks.hint("merge"), "venue")
        .where(_could_improve(least(max_overlap, "other_reach"), other_size))
        .withColumn("other", explode("others"))
        .where(
            _could_improve(mask_overlap_bound, other_size)
            & (col("owner") != col("other.owner"))
        )
        .select("owner", "other.owner", _jaccard_similarity(overlap, size + other_size))
        .toDF("owner", "partner", "similarity")
    )


def _verify_candidates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the similar ``pairs``, joining to ``sets`` to compute any null ``similarity``."""
    pairs = materialize(pairs)
    is_unscored = col("similarity").isNull()
    candidates = materialize(pairs.where(is_unscored).drop("similarity"))
    overlap = F.size(array_intersect("items", "others"))
    with_owner_set = lookup(candidates, sets, "owner")
    with_both_sets = SkewedGroups.probe(candidates, "partner").lookup(
        with_owner_set, sets.toDF("partner", "others")
    )
    similarity = _jaccard_similarity(overlap, F.size("items") + F.size("others"))
    scored_pairs = with_both_sets.select(
        "owner", "partner", similarity.alias("similarity")
    )
    return pairs.where(~is_unscored).union(
        scored_pairs.where(col("similarity") >= _MIN_SIMILARITY)
    )


def _restore_owner_names(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return every owner in ``sizes`` with its match, if any, mapping numeric IDs back to names."""
    names = sizes.select(
        col("number").alias("partner_number"), col("owner").alias("partner")
    )
    partners = lookup(
        pairs.toDF("number", "partner_number", "similarity"), names, "partner_number"
    )
    return sizes.join(partners, "number", "left").select(
        "owner", "size", "partner", "similarity"
    )


def nearest_sets(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Find the nearest neighbour of each set with at least ``min_size`` items.

    Returns ``owner``, ``size``, ``partner`` and ``similarity``. The last two are null if no other
    such set meets the similarity threshold.
    """
    owner_groups = SkewedGroups.probe(members, "owner")
    hashed_members = members.select("owner", xxhash64("item").alias("item"))
    members = materialize(
        owner_groups.condense(hashed_members, lambda df: df.distinct())
    )
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    sizes = sizes.where(col("size") >= min_size).orderBy("owner")
    sizes = materialize(sizes.withColumn("number", monotonically_increasing_id()))
    sets = materialize(_build_ordered_sets(members, sizes, owner_groups))
    sets = materialize(with_group_totals(sets, "items", partner=F.min("owner")))

    is_canonical = col("owner") == col("partner")
    distinct_sets = sets.where(is_canonical).select("owner", "items")
    duplicate_pairs = _symmetrise_pairs(
        sets.where(~is_canonical).withColumn("similarity", lit(1.0))
    )
    initial_pairs = materialize(
        _select_best_pairs(
            duplicate_pairs.union(
                _verify_candidates(
                    _find_neighbour_candidates(distinct_sets), distinct_sets
                )
            )
        )
    )
    lower_bound = coalesce("similarity", lit(0.0)).alias("found")
    sets_with_bounds = materialize(
        distinct_sets.join(initial_pairs, "owner", "left").select(
            "owner", "items", lower_bound
        )
    )
    prefix_pairs = _verify_candidates(
        _find_prefix_candidates(sets_with_bounds), distinct_sets
    )
    return _restore_owner_names(
        materialize(_select_best_pairs(initial_pairs.union(prefix_pairs))), sizes
    )
