"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On Sampling with Probability Proportional to Size" (1997). Texts are never shuffled and no
source is sorted: two small histograms locate each source's cutoff rank, which is then joined to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.frames import named_struct, temp_column_name, with_struct_fields
from playledger.llm.words import word_count
from playledger.operators.joins import join_skewed
from playledger.operators.ranking import first_per_group
from playledger.session import materialize

# Bin count per histogram pass. Each pass subdivides the previous bin containing a source's cutoff.
RANK_BINS = (2**8, 2**16)
MIX_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add the number of copies of each document to include in the mix.

    A budget of ``share`` times the total size is split across sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed. Each
    source is first repeated in full as many times as fits its target. The remainder is sampled with
    ``inclusion`` probabilities proportional to ``priority`` (rounded to three significant digits) and capped
    at 1, which guarantees selection. Documents are ranked by random odds divided by inclusion odds, and the
    lowest ranks are selected. The sample size is fixed in units of ``size``, so each target is met to within
    half a document; a size of 1 samples a fixed number of documents.

    ``size`` defaults to the word count of ``text``, and ``priority`` to the logarithm of the size, which
    downweights very short documents. Adds or replaces ``size``, ``source_size``, ``target``, ``inclusion``,
    ``copies`` and ``taken`` (size times copies). Other columns are preserved.

    Null is treated as its own source, and sources without a weight get no copies. Null or empty texts have
    size 0 and appear only in the full repeats; long texts are never split. Priorities that are null or
    below 1e-9 are set to 1e-9. The random draw is a deterministic function of the seed, id and size, so rows
    with the same id and size, including null ids, tie and are selected together. Empty input returns no rows.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    metadata_col = temp_column_name()
    plan_col = temp_column_name()
    clamped_priority = (
        F.lit(None).cast("double")
        if priority is None
        else F.greatest(priority.cast("double"), F.lit(1e-9))
    )
    metadata_fields = {
        "id": F.col(id_col),
        "source": F.col(source_col),
        "size": size,
        "priority": clamped_priority,
    }
    # The explode generator makes Spark count words only once, however often the size is referenced.
    docs = docs.withColumn(
        metadata_col, F.explode(F.array(named_struct(metadata_fields)))
    )

    doc_metadata = materialize(docs.select(F.col(metadata_col).alias("doc")))
    quotas = materialize(_compute_quotas(doc_metadata, weights, share, max_copies))
    plans = materialize(_with_cutoffs(doc_metadata, quotas, seed))

    doc, quota = F.col(metadata_col), F.col(plan_col)
    joined = docs.join(
        plans.select(F.struct("*").alias(plan_col)),
        doc["source"].eqNullSafe(quota["source"]),
        "left",
    )
    is_sampled = F.coalesce(
        _sampling_rank(doc, quota["scale"], seed) <= quota["cutoff"], F.lit(False)
    )
    copies = quota["whole"] + is_sampled.cast("int")
    inclusion = _inclusion_probability(doc, quota["scale"])
    values = (
        doc["size"],
        quota["source_size"],
        quota["target"],
        inclusion,
        copies,
        copies * doc["size"],
    )
    return with_struct_fields(
        joined, named_struct(dict(zip(MIX_COLUMNS, values))), MIX_COLUMNS
    ).drop(metadata_col, plan_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each ``mix_sources`` output row ``copies`` times, adding a zero-based ``copy`` index."""
    temp_col = temp_column_name()
    exploded = F.posexplode(F.array_repeat(F.lit(True), F.col("copies"))).alias(
        "copy", temp_col
    )
    return mixed_docs.drop("copy").select("*", exploded).drop(temp_col)


def _with_water_filling_level(rows: DataFrame, budget: Column, *keys: str) -> DataFrame:
    """Add the ``level`` at which ``least(room, level * slope)`` sums to ``budget`` within each group.

    The sum is the minimum over k of the linear function with the first k rows saturated, so the level
    is the maximum of their solutions. Unsaturated rows are summed in reverse order because Spark would
    recompute a shrinking window frame for every row.
    """
    group_window = Window.partitionBy(*keys)
    reverse_saturation_window = group_window.orderBy(
        F.try_divide("room", "slope").desc_nulls_first()
    )
    unsaturated_window = reverse_saturation_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    saturated_total = F.sum("room").over(group_window) - F.sum("room").over(
        unsaturated_window
    )
    levels = rows.withColumn(
        "level",
        F.try_divide(budget - saturated_total, F.sum("slope").over(unsaturated_window)),
    )
    return levels.withColumn(
        "level", F.coalesce(F.max("level").over(group_window), F.lit(0.0))
    )


def _compute_quotas(
    doc_metadata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, ``target``, ``whole`` copies, remainder (``rest``) and probability ``scale``."""
    doc = F.col("doc")
    strata = doc_metadata.groupBy(
        doc["source"].alias("source"), _priority(doc).alias("priority")
    )
    strata = strata.agg(F.sum("doc.size").alias("room"))
    sources = strata.groupBy("source").agg(F.sum("room").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = join_skewed(sources, weights, ["source"], "left").withColumns(
        {
            "room": max_copies * F.col("source_size"),
            "slope": F.greatest("weight", F.lit(0.0)),
        }
    )
    targets = (
        _with_water_filling_level(
            sources, share * F.sum("source_size").over(Window.partitionBy())
        )
        .selectExpr(
            "source", "source_size", "least(double(room), level * slope) AS target"
        )
        .withColumn(
            "whole", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("rest", F.expr("target - whole * source_size"))
    )
    strata = join_skewed(strata, targets, ["source"]).withColumn(
        "slope", F.expr("priority * room")
    )
    return (
        _with_water_filling_level(strata, F.col("rest"), "source")
        .groupBy(*targets.columns)
        .agg(F.max("level").alias("scale"))
    )


def _priority(doc: Column) -> Column:
    """Return the priority rounded to three significant digits, keeping cardinality low for sources of any size."""
    raw_priority = F.coalesce(doc["priority"], F.log2(doc["size"] + 2))
    unit = F.pow(F.lit(10.0), F.floor(F.log10(raw_priority)) - 2)
    return F.rint(raw_priority / unit) * unit


def _inclusion_probability(doc: Column, scale: Column) -> Column:
    return F.when(
        doc["size"] > 0, F.least(F.lit(1.0), scale * _priority(doc))
    ).otherwise(0.0)


def _sampling_rank(doc: Column, scale: Column, seed: int) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc["id"], doc["size"]), 12) + 0.5
    ) / 2.0**52
    inclusion = _inclusion_probability(doc, scale)
    return F.when(
        inclusion > 0,
        F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion),
    )


def _with_cutoffs(doc_metadata: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add ``cutoff``, the rank at which a source's cumulative size is closest to its remainder (``rest``)."""
    ranked = (
        join_skewed(doc_metadata.select("doc", "doc.source"), quotas, ["source"])
        .select(
            "source",
            "rest",
            "doc.size",
            _sampling_rank(F.col("doc"), F.col("scale"), seed).alias("rank"),
        )
        .filter("rank IS NOT NULL")
    )
    normalized_rank = 1 - 1 / (1 + F.col("rank"))
    candidates = ranked.withColumns({"below": F.lit(0), "cutoff": F.lit(0.0)})
    for n_bins in RANK_BINS:
        bin_id = F.floor(n_bins * normalized_rank)
        cutoff_bins = materialize(
            _find_cutoff_bins(candidates.withColumn("bin", bin_id)).select(
                "source", "bin", "below", "cutoff"
            )
        )
        candidates = join_skewed(
            ranked.withColumn("bin", bin_id), cutoff_bins, ["source", "bin"]
        )
    boundary_ranks = _find_cutoff_bins(candidates.withColumn("bin", F.col("rank")))
    cutoffs = boundary_ranks.selectExpr(
        "source", "IF(below + size / 2 <= rest, rank, cutoff) AS cutoff"
    )
    return join_skewed(quotas, cutoffs, ["source"], "left").fillna({"cutoff": 0.0})


def _find_cutoff_bins(binned: DataFrame) -> DataFrame:
    """Return the bin where each source's cumulative size reaches ``rest``, with its ``size`` and maximum ``rank``.

    ``below`` and ``cutoff`` are updated to the total size and maximum rank of all rows preceding that bin.
    """
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins = (
        binned.groupBy("source", "rest", "below", "cutoff", "bin")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumn(
            "below", F.col("below") + F.zeroifnull(F.sum("size").over(preceding_window))
        )
        .withColumn(
            "cutoff", F.greatest("cutoff", F.max("rank").over(preceding_window))
        )
    )
    return first_per_group(bins.filter("below < rest"), ["source"], [F.desc("bin")])
