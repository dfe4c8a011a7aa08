"""Revenue per product, updated incrementally from both change feeds without rereading the extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.functions.money import sum_amounts
from merchflow.operators.dedup import keep_first
from merchflow.operators.joins import lookup_join
from merchflow.plans.catalogue.cleaning import clean, is_product_post
from merchflow.plans.catalogue.products import revenue, with_revenue
from merchflow.plans.updates.upserts import (
    best_per_sku,
    clean_erp_messages,
    last_per_product,
    clean_web_messages,
)
from merchflow.sources.tables import Extracts, read_extracts, read_source
from merchflow.storage.buckets import BUCKET_COLUMN, Buckets
from merchflow.storage.keyed import KeyedTable
from merchflow.storage.scratch import materialise
from merchflow.storage.workspace import Workspace

# State stored for a product's ERP row and post. Order matters: the leading columns determine version precedence.
_ERP_STATE_COLUMNS = ["changed_at", "erp_change_id", "in_erp", "price"]
_POST_STATE_COLUMNS = ["is_product", "post_modified", "web_change_id", "total_sales"]


def _keep_latest_revision(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["product_id"], [F.desc("revision")])


def _is_merged() -> Column:
    return F.col("in_erp").eqNullSafe(True) & F.isnotnull("is_product")


def _price_and_revenue() -> Column:
    return F.when(_is_merged(), F.struct("price", revenue().alias("revenue")))


class LiveRevenue(KeyedTable):
    """A stored table holding the current ERP and listing state for every bridge link.

    Links whose product or listing does not exist yet are retained, since a later message may supply it.
    `details` lists shop columns to store in addition to sales. Rows are bucketed by product, with a
    secondary index bucketed by sku, so a batch of messages reads only the affected buckets.
    """

    def __init__(self, workspace: Workspace, name: str, details: Sequence[str] = ()):
        super().__init__(
            workspace, name, "product_id", _keep_latest_revision, bucketed=True
        )
        self.details = details
        self._index = f"{name}/by_sku"

    def _sku_buckets(self) -> Buckets:
        return self._buckets()._replace(key="sku")

    def start_from(self, cleaned: Extracts) -> None:
        """Initialise the table and its sku index from a month's cleaned master, bridge and listing."""
        links = cleaned.bridge.where("id_web IS NOT NULL").withColumnRenamed(
            "id_web", "sku"
        )
        self.workspace.store(
            self._index, self._sku_buckets().deal(links), partition_by=[BUCKET_COLUMN]
        )
        links_with_erp = links.join(
            cleaned.erp.withColumn("in_erp", F.lit(True)), "product_id", "left"
        )
        joined = lookup_join(
            links_with_erp,
            cleaned.web.withColumn("is_product", is_product_post()),
            ["sku"],
            "left",
        )
        initial_state = joined.withColumns(
            {
                "changed_at": F.lit(None).cast("timestamp_ntz"),
                "erp_change_id": F.lit(None).cast("bigint"),
                "web_change_id": F.lit(None).cast("bigint"),
                "revision": F.lit(0),
                "old": F.lit(None).cast("struct<price: double, revenue: double>"),
            }
        )
        self.reset(
            initial_state.select(
                "product_id",
                "sku",
                *_ERP_STATE_COLUMNS,
                *_POST_STATE_COLUMNS,
                *self.details,
                "revision",
                "old",
            )
        )

    def apply_messages(
        self, erp_feed: DataFrame, web_feed: DataFrame, batch_no: int | None = None
    ) -> DataFrame:
        """Upsert the products changed by these messages and return each with its `old` and `new` values.

        Both are structs of price and revenue, or null while the product is not merged. Only messages that
        supersede the stored state are applied, so replaying a message has no effect.
        """
        erp_versions = last_per_product(clean_erp_messages(erp_feed)).withColumns(
            {"erp_change_id": F.col("change_id"), "in_erp": ~F.col("is_deleted")}
        )
        post_versions = best_per_sku(clean_web_messages(web_feed)).withColumns(
            {"web_change_id": F.col("change_id"), "is_product": is_product_post()}
        )
        erp_state = F.struct(*_ERP_STATE_COLUMNS)
        post_state = F.struct(*_POST_STATE_COLUMNS, *self.details)
        erp_updates = materialise(
            erp_versions.select("product_id", erp_state.alias("new_erp"))
        )
        post_updates = materialise(
            post_versions.select("sku", post_state.alias("new_post"))
        )
        sku_index = self.workspace.read(self._index).where(
            self._sku_buckets().holding(post_updates)
        )
        matched_links = lookup_join(sku_index, post_updates, ["sku"], "left_semi")
        affected = self.read_for(
            matched_links.select("product_id")
            .union(erp_updates.select("product_id"))
            .distinct()
        )
        candidates = lookup_join(
            affected.join(erp_updates, "product_id", "left"),
            post_updates,
            ["sku"],
            "left",
        )

        revision = self.version_for(batch_no)
        updated = candidates.where(
            (F.col("new_erp") > erp_state) | (F.col("new_post") > post_state)
        ).select(
            "product_id",
            "sku",
            F.greatest(erp_state, "new_erp").alias("erp"),
            F.greatest(post_state, "new_post").alias("post"),
            F.lit(revision).alias("revision"),
            _price_and_revenue().alias("old"),
        )
        written = self.apply(
            updated.select("product_id", "sku", "erp.*", "post.*", "revision", "old"),
            batch_no,
        )
        return written.where(F.col("revision") == revision).select(
            "product_id", "old", _price_and_revenue().alias("new")
        )

    def read(self) -> DataFrame:
        """Return current revenue per product, equivalent to a full merge of the extracts and all applied messages."""
        merged = super().read().where(_is_merged())
        return with_revenue(
            merged.select("product_id", "sku", *self.details, "price", "total_sales")
        )


def live_revenue(workspace: Workspace) -> LiveRevenue:
    """Return the incrementally updated equivalent of the monthly close's `revenue_by_product` table."""
    return LiveRevenue(workspace, "live_revenue", ["post_title"])


def refresh_revenue(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the `live_revenue` table and its total from both change feeds.

    Returns the products that were 'inserted' into or 'deleted' from the merged set, or whose revenue was
    'updated', with their old and new revenue. Only changed products are written, so rerunning with the
    same feeds returns no rows. The total is stored as `live_total_revenue`.
    """
    workspace = Workspace(spark, output_dir)
    table = live_revenue(workspace)
    if not table.exists():
        table.start_from(clean(read_extracts(spark, source_dir)))
    erp_feed = read_source(spark, source_dir, "erp_changes")
    web_feed = read_source(spark, source_dir, "web_changes")
    updated = table.apply_messages(erp_feed, web_feed)
    workspace.store(
        "live_total_revenue",
        table.read().agg(sum_amounts(F.col("revenue")).alias("total_revenue")),
    )

    old_revenue = F.col("old.revenue")
    new_revenue = F.col("new.revenue")
    change_type = (
        F.when(F.isnull("old") & F.isnotnull("new"), "inserted")
        .when(F.isnotnull("old") & F.isnull("new"), "deleted")
        .when(~old_revenue.eqNullSafe(new_revenue), "updated")
    )
    changes = updated.withColumns(
        {
            "change_type": change_type,
            "old_revenue": old_revenue,
            "new_revenue": new_revenue,
        }
    )
    return changes.where("change_type IS NOT NULL").drop("old", "new")
