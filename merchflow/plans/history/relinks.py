"""Detect web ID changes between archived bridge snapshots, which reattribute sales without failing any check."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchflow.operators.joins import nullable_lookup_join
from merchflow.operators.ordered import with_previous_value, with_running_sums
from merchflow.plans.catalogue.cleaning import build_bridge
from merchflow.plans.history.months import MONTH_COLUMN
from merchflow.sources.tables import read_source
from merchflow.storage.scratch import materialise

_IS_CHANGED = "old_id_web IS DISTINCT FROM new_id_web"


def _with_previous_link(bridges: DataFrame) -> DataFrame:
    """Add each product's web ID at `previous_date` to the cleaned monthly bridges, dropping its first snapshot.

    `is_restored` is true when the new ID matches the one in the snapshot before `previous_date`.
    """
    product_window = Window.partitionBy("product_id").orderBy(MONTH_COLUMN)
    has_older_snapshot = F.lag(MONTH_COLUMN, 2).over(product_window).isNotNull()
    older_id = F.lag("id_web", 2).over(product_window)
    return (
        bridges.withColumns(
            {
                "previous_date": F.lag(MONTH_COLUMN).over(product_window),
                "old_id_web": F.lag("id_web").over(product_window),
            }
        )
        .withColumn(
            "is_restored", has_older_snapshot & older_id.eqNullSafe(F.col("id_web"))
        )
        .withColumnRenamed("id_web", "new_id_web")
        .where("previous_date IS NOT NULL")
    )


def bridge_relinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products whose web ID changed between bridge snapshots, reattributing sales without failing any check.

    A change is 'linked' (from a null ID), 'unlinked' (to a null ID) or 'relinked'. `previous_holder` is the
    product previously mapped to the new ID.
    """
    # The join implies this filter on only one of the two branches. Applying it to both lets Spark reuse the shuffle.
    bridges = build_bridge(
        read_source(spark, source_dir, "liaison_archive").where(
            F.isnotnull(MONTH_COLUMN)
        ),
        [MONTH_COLUMN],
    )
    previous_holders = bridges.groupBy(
        F.col(MONTH_COLUMN).alias("previous_date"), F.col("id_web").alias("new_id_web")
    ).agg(F.min("product_id").alias("previous_holder"))
    change_type = (
        F.when(F.isnull("old_id_web"), "linked")
        .when(F.isnull("new_id_web"), "unlinked")
        .otherwise("relinked")
    )
    return nullable_lookup_join(
        _with_previous_link(bridges).where(_IS_CHANGED),
        previous_holders,
        ["previous_date", "new_id_web"],
    ).select(
        MONTH_COLUMN,
        "product_id",
        "previous_date",
        change_type.alias("change_type"),
        "old_id_web",
        "new_id_web",
        "previous_holder",
    )


def bridge_paste_shifts(
    spark: SparkSession, source_dir: str, min_products: int = 3
) -> DataFrame:
    """Detect blocks of bridge rows whose web IDs shifted by one row, e.g. from pasting the column one cell off.

    Each month's changed rows are compared in source order. A shift is 'down' if each row's new ID is the previous
    row's old ID, and 'up' if its old ID is the previous row's new ID. Null IDs shift too, but because they are
    common, two rows match on null only if there is no unchanged ID between them.

    Returns the first and last row and product of each block of at least `min_products`, so it can be corrected in
    bulk. `is_repair` marks blocks that mostly restore earlier IDs and need no further action.
    """
    archive = read_source(spark, source_dir, "liaison_archive").withColumn(
        "place", F.col("row_no")
    )
    changed_ids = F.when(F.expr(_IS_CHANGED), F.struct("old_id_web", "new_id_web"))
    links = _with_previous_link(build_bridge(archive, [MONTH_COLUMN])).where(
        "coalesce(old_id_web, new_id_web) IS NOT NULL"
    )
    links = materialise(
        links.select(
            MONTH_COLUMN, "place", "product_id", "is_restored", changed_ids.alias("ids")
        )
    )
    numbered_links, _ = with_running_sums(
        links, [MONTH_COLUMN, "place"], {"line": F.lit(1)}
    )
    changes = numbered_links.where("ids IS NOT NULL").withColumn(
        "ids", F.col("ids").withField("line", F.col("line"))
    )
    lagged_changes = with_previous_value(
        changes, MONTH_COLUMN, ["place"], "ids", "above"
    )

    def flag_block_start(current_field: str, previous_field: str) -> Column:
        continues_block = F.expr(
            f"ids.{current_field} <=> above.{previous_field} AND (ids.{current_field} IS NOT NULL OR line = above.line + 1)"
        )
        return F.when(continues_block, 0).otherwise(1)

    start_flags = {
        "down": flag_block_start("new_id_web", "old_id_web"),
        "up": flag_block_start("old_id_web", "new_id_web"),
    }
    block_assignments, _ = with_running_sums(
        lagged_changes, [MONTH_COLUMN, "place"], start_flags
    )
    block_rows = block_assignments.unpivot(
        [MONTH_COLUMN, "place", "product_id", "is_restored"],
        list(start_flags),
        "direction",
        "block_no",
    )
    blocks = block_rows.groupBy(MONTH_COLUMN, "direction", "block_no").agg(
        F.min("place").alias("first_row_no"),
        F.max("place").alias("last_row_no"),
        F.min_by("product_id", "place").alias("first_product_id"),
        F.max_by("product_id", "place").alias("last_product_id"),
        F.count("*").alias("products_count"),
        (2 * F.count_if("is_restored") > F.count("*")).alias("is_repair"),
    )
    return blocks.where(F.col("products_count") >= min_products).drop("block_no")
