"""Mix sources to target weights using capped water-filling.

The result is a plan with one row per source. A document's copy count is derived from that row and
a hash of its id, so applying the plan requires no sort and no grouping by source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cellmeter.llm.documents import doc_id, text, row_struct
from cellmeter.llm.lookup import salted_join
from cellmeter.sources.scratch import materialize

# Approximate number of candidates per source for filling the gap left in its fractional epoch.
_MAX_GAP_CANDIDATES = 1000


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``: words split on ASCII whitespace, 0 for null."""
    word_count = regexp_count(text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return materialize(
        docs.select(
            doc_id(),
            _null_safe_source_key().source.alias("source"),
            word_count.alias("size"),
        )
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to match the source weights, leaving all columns unchanged.

    ``weights`` has ``source`` and ``weight``. See ``plan_mix`` for parameters and edge cases.
    """
    plan = plan_mix(count_words(docs), weights, share, max_epochs, seed)
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return allocate_copies(docs, plan).select("row", copies).select("row.*")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a per-source sampling plan that determines each document's copy count.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The budget is ``share`` times the total size.
    Each source meets its target with full epochs plus one fractional epoch. For the fractional
    epoch, documents are ordered by a seeded sampling key (``ticket``) and selected until one
    overflows; later ones then fill the gap. Documents are never split, and a source misses its
    target by at most half a document, usually a short one.

    A null source is treated as a regular source. Sources without a positive weight are excluded,
    and duplicate weights are summed. A null size counts as 0, and a source of size 0 contributes no
    rows. Within a source, rows with the same id (including null) share a sampling key and are
    selected together. Ties are broken by sampling key. Other columns are ignored, and empty input
    returns an empty plan.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    sampling_units = materialize(
        sizes.groupBy(
            _null_safe_source_key().alias("key"),
            _sampling_key(lit(seed)).alias("ticket"),
        ).agg(coalesce(F.sum("size"), lit(0)).alias("size"))
    )
    grouped_weights = weights.filter(col("weight") > 0).groupBy(
        _null_safe_source_key().alias("key")
    )
    sources = materialize(
        sampling_units.groupBy("key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("tickets"))
        .join(
            grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _water_fill(sources, share, max_epochs).withColumn("epochs", epochs)

    remainder = col("target") - col("epochs") * col("source_size")
    gaps = targets.select("key", remainder.alias("gap")).filter(col("gap") > 0)
    # Sort each source's sampling key ranges first, then the keys within one range. This bit count
    # limits both sorts to about the square root of the number of documents.
    range_bits = max(1, sampling_units.count().bit_length() // 2)
    bucketed = sampling_units.withColumn("range", shiftright("ticket", 64 - range_bits))
    range_sizes = bucketed.groupBy("key", "range").agg(F.sum("size").alias("size"))
    cutoff_ranges = _find_first_overflow(range_sizes.join(gaps, "key"), "range")
    cutoffs = _find_first_overflow(
        bucketed.join(cutoff_ranges, ["key", "range"]), "ticket"
    )
    cutoffs = cutoffs.withColumnRenamed("ticket", "cutoff")
    fractional_epochs = _fill_gaps(
        sampling_units.join(cutoffs, "key").join(
            sources.select("key", "tickets"), "key"
        )
    )
    return materialize(
        targets.join(fractional_epochs, "key", "left").withColumn("seed", lit(seed))
    )


def allocate_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with ``copies``, ``source_size`` and ``target``."""
    sampling_key = _sampling_key(col("seed"))
    in_fractional_epoch = (sampling_key < col("cutoff")) | array_contains(
        "fillers", sampling_key
    )
    copies = col("epochs") + when(in_fractional_epoch, 1).otherwise(0)
    keyed = docs.select(row_struct(), doc_id(), _null_safe_source_key().alias("key"))
    joined = salted_join(keyed, plan, "key", spread_by="doc_id")
    return joined.select("row", copies.alias("copies"), "source_size", "target")


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in ``docs``, in code point order, null last."""
    sources = docs.select(_null_safe_source_key().source.alias("source")).distinct()
    numbered = materialize(
        sources.orderBy(asc_nulls_last("source")).withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy("part").agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("part")) - col("n") - col("first")
    weight_index = ((col("serial") + col("shift")) % len(weights)).cast("int")
    return numbered.join(
        partition_stats.select("part", offset.alias("shift")), "part"
    ).select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def _water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its weight times a common level, limited to its cap.

    Each iteration clamps the sources that exceed their cap and raises the level for the rest.
    If the caps sum to less than the budget, every weighted source ends at its cap.
    """
    cap = col("source_size") * float(max_epochs)
    total_size, uncapped_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    level, capped_size = 0.0, 0.0
    while (
        uncapped_weight
        and (next_level := (share * total_size - capped_size) / uncapped_weight) > level
    ):
        level = next_level
        exceeds_cap = col("weight") * level > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(exceeds_cap, cap).otherwise(0.0)),
            F.sum(when(~exceeds_cap, col("weight"))),
        ).first()
    return sources.withColumn("target", least(col("weight") * level, cap))


def _find_first_overflow(df: DataFrame, order_by: str) -> DataFrame:
    """Find each source's first row whose running size exceeds ``gap``, and the gap left before it."""
    running_size = F.sum("size").over(Window.partitionBy("key").orderBy(order_by))
    with_gap = df.withColumn("gap", col("gap") - (running_size - col("size")))
    first_overflow = with_gap.filter((col("gap") >= 0) & (col("gap") < col("size")))
    return materialize(first_overflow.select("key", order_by, "gap"))


def _fill_gaps(sampling_units: DataFrame) -> DataFrame:
    """Return each source's ``cutoff`` and ``fillers``, the sampling keys that fill its gap.

    Starting at the cutoff, greedily select the documents that still fit. Then add the shortest
    skipped document if that brings the total closer to the target.
    """
    sampling_key = col("ticket")
    size = col("size")
    gap = col("gap")
    # Sampling keys are uniform, so distance from the cutoff estimates rank without a sort.
    estimated_rank = (
        (sampling_key.cast("double") - col("cutoff")) / 2.0**64 * col("tickets")
    )
    candidates = (
        sampling_units.filter(
            (sampling_key >= col("cutoff"))
            & (estimated_rank < _MAX_GAP_CANDIDATES)
            & (size > 0)
        )
        .groupBy("key", "cutoff", "gap")
        .agg(sort_array(collect_list(struct(sampling_key, size))).alias("queue"))
    )

    def add_if_fits(acc: Column, unit: Column) -> Column:
        remaining = acc.gap - unit.size
        selected = array_append(acc.taken, unit.ticket)
        updated = struct(remaining.alias("gap"), selected.alias("taken"))
        return when(remaining >= 0, updated).otherwise(acc)

    def add_shortest_if_closer(acc: Column) -> Column:
        skipped = F.filter(
            "queue", lambda unit: ~array_contains(acc.taken, unit.ticket)
        )
        shortest = array_min(
            transform(skipped, lambda unit: array(unit.size, unit.ticket))
        )
        with_shortest = array_append(acc.taken, shortest[1])
        return when(shortest[0] < 2 * acc.gap, with_shortest).otherwise(acc.taken)

    initial_state = struct(gap, array().cast("array<long>").alias("taken"))
    fillers = aggregate("queue", initial_state, add_if_fits, add_shortest_if_closer)
    return candidates.select("key", "cutoff", fillers.alias("fillers"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match in joins."""
    return struct(col("source").cast("string").alias("source"))


def _sampling_key(seed: Column) -> Column:
    return xxhash64(seed, doc_id())
