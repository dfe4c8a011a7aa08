"""Mix sources to target weights using Efraimidis-Spirakis sampling in pure Spark SQL.

Each source gets a word budget, which is first filled with full epochs. The remainder is filled by weighted sampling
without replacement: each document gets an exponential sampling key divided by its quality weight, and documents are
selected in key order until their cumulative size reaches the budget.

Only the cutoff key is needed, which avoids sorting a source in a single task. The cumulative sum is computed first
over narrow key buckets, then within the bucket that crosses the budget. The documents are never shuffled for this.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchflow.llm.blocks import unique_column_name, with_struct_fields
from merchflow.storage.scratch import ScratchSpace, materialise

BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Budget allocation runs in a single task that holds one row per source.
MAX_SOURCES = 1_000_000

_MIN_QUALITY = 1e-9


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def prose_quality(text: Column | str) -> Column:
    """Return a quality weight: 1 for plain prose, falling to 0.5 when 2% of bytes are typical markup or spam symbols."""
    symbol_count = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, r"[!#$%&*<=>@^_{|}~]+", "")
    )
    return 1 / (
        1
        + 50 * F.coalesce(F.try_divide(symbol_count, F.octet_length(text)), F.lit(0.0))
    )


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a weight column for `mix_sources` from a mapping of source name to weight."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Build a weight column for `mix_sources` by cycling `weights` over sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _log_sampling_key(key: str, size: Column, quality: Column, seed: int) -> Column:
    """Return log(exponential variate / quality). The variate is hashed from the row, so reruns are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, size), 12) + 0.5
    ) / 2.0**52
    positive_quality = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return F.log(-F.log(uniform) / F.least(positive_quality, F.lit(1 / _MIN_QUALITY)))


def _targets(
    sources: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. Each position in that order gives a candidate level:
    the words per unit of weight if only the preceding sources are capped. The highest candidate is the actual level.
    """
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * max_epochs
    asc_window = Window.orderBy(F.try_divide("source_size", "weight"), "source")
    budget = budget_share * F.sum("source_size").over(Window.partitionBy())
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    capped_size = F.coalesce(
        F.sum(F.when(F.col("weight") > 0, cap)).over(preceding_window), F.lit(0)
    )
    desc_window = Window.orderBy(
        F.try_divide("source_size", "weight").desc(), F.desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = weighted.withColumn(
        "level", F.try_divide(budget - capped_size, uncapped_weight)
    )
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return candidates.select(
        "source", "source_size", F.least(cap, level * F.col("weight")).alias("target")
    )


def _join_by_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner", source: str = "source"
) -> DataFrame:
    """Null-safe join on source. Spark broadcasts a small materialised `per_source`, or else splits skewed partitions."""
    right_key = unique_column_name(df, "other_source")
    join_condition = F.col(source).cast("string").eqNullSafe(F.col(right_key))
    return df.join(
        per_source.withColumnRenamed("source", right_key), join_condition, how
    ).drop(right_key)


def _find_cutoff_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Find each source's bucket (`cell`) where cumulative size exceeds `rest`, with its `size` and remaining `rest`."""
    bucket_sizes = df.groupBy("source", "rest", bucket.alias("cell")).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("cell")
    ) - F.col("size")
    return bucket_sizes.withColumn("rest", F.col("rest") - preceding_size).where(
        "rest >= 0 AND rest < size"
    )


def _compute_quotas(
    draws: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, number of full `epochs`, and cutoff key for the final partial epoch."""
    with ScratchSpace(draws.sparkSession) as scratch:
        draws, num_documents = scratch.keep_counting(draws)
        sources, num_sources = scratch.keep_counting(
            draws.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        if num_sources > MAX_SOURCES:
            raise ValueError(
                f"A mix takes at most {MAX_SOURCES} sources, but there are {num_sources}."
            )
        target_size = F.round("target").cast("long")
        remainder = F.try_mod(target_size, F.col("source_size"))
        epoch_cols = {
            "epochs": F.try_divide(target_size - remainder, F.col("source_size")).cast(
                "int"
            ),
            "rest": remainder,
        }
        targets = scratch.keep(
            _targets(sources, weight, budget_share, max_epochs).withColumns(epoch_cols)
        )

        # Log key density is at most 1/e, so both bucket count and bucket size scale with sqrt(num_documents).
        bucket = F.floor(F.col("draw") * math.ceil(math.sqrt(num_documents) / 8))
        cutoff_buckets = _find_cutoff_bucket(
            _join_by_source(draws, targets.select("source", "rest")), bucket
        )
        candidates = _join_by_source(
            draws, scratch.keep(cutoff_buckets.drop("size"))
        ).where(bucket == F.col("cell"))
        cutoff_draws = _find_cutoff_bucket(candidates, F.col("draw"))
        cutoffs = cutoff_draws.select(
            "source",
            F.col("cell").alias("last_draw"),
            F.expr("2 * rest >= size").alias("takes_last"),
        )
        return materialise(_join_by_source(targets.drop("rest"), cutoffs, "left"))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    size: Column,
    quality: Column,
    key: str = "doc_id",
    source: str = "source",
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    The budget is `budget_share` times the total size and is allocated to sources by `weight`, with each source capped
    at `max_epochs` epochs. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Rows with a null or zero size are never sampled, and rows with a null or
    non-positive `quality` are sampled last. Rows with the same key, size and quality tie and are included or excluded
    together. Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    projected = documents.select(key, F.col(source).cast("string"), size, quality).toDF(
        "key", "source", "size", "quality"
    )
    draws = projected.select(
        "source",
        "size",
        _log_sampling_key("key", F.col("size"), F.col("quality"), seed).alias("draw"),
    )
    quotas = _compute_quotas(draws, weight, budget_share, max_epochs)

    size_col = unique_column_name(documents, "own_size")
    quota_col = unique_column_name(documents, "quota")
    joined = _join_by_source(
        documents,
        quotas.select("source", F.struct("*").alias(quota_col)),
        "left",
        source,
    )
    quota = F.col(quota_col)
    draw = _log_sampling_key(key, F.col(size_col), quality, seed)
    in_last_epoch = F.signum(draw - quota["last_draw"]) < quota["takes_last"].cast(
        "int"
    )
    copies = F.when(
        F.col(size_col) > 0, quota["epochs"] + in_last_epoch.cast("int")
    ).otherwise(0)
    source_fields = [quota[name].alias(name) for name in ("source_size", "target")]
    output_struct = F.struct(
        F.col(size_col).alias("size"), *source_fields, copies.alias("copies")
    )
    return with_struct_fields(joined.withColumn(size_col, size), output_struct).drop(
        size_col, quota_col
    )


def expand_epochs(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `epoch` column."""
    return mixed.withColumn(
        "epoch", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )
