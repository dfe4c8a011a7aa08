"""Upserts that keep the stored product master and listing current between extracts.

Each stored row carries its change timestamp, and deleted products are retained as tombstones.
Late or duplicate messages can therefore arrive in any batch without overwriting newer data.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators.dedup import keep_first
from merchflow.operators.profile import blanks_to_null
from merchflow.operators.spans import TimeSpan
from merchflow.plans.catalogue.cleaning import (
    clean_master,
    filter_posts_with_sku,
    build_listing,
    post_priority,
)
from merchflow.sources.schemas import ERP_COLUMNS
from merchflow.sources.tables import read_source
from merchflow.storage.keyed import KeyedTable
from merchflow.storage.workspace import Workspace

LISTING_COLUMNS = ["sku", "post_type", "post_title", "total_sales", "post_modified"]

# Default CDC columns that make an ERP extract row rank as older than any change message.
EXTRACT_CDC_DEFAULTS = [
    "false AS is_deleted",
    "NULL::timestamp_ntz AS changed_at",
    "NULL::bigint AS change_id",
]


def clean_erp_messages(feed: DataFrame) -> DataFrame:
    """Drop ERP messages without a product id, convert blanks to null and default `is_deleted` to false."""
    return blanks_to_null(feed.where("product_id IS NOT NULL")).fillna(
        False, ["is_deleted"]
    )


def clean_web_messages(feed: DataFrame) -> DataFrame:
    """Drop shop messages without a sku and convert blanks to null."""
    return blanks_to_null(filter_posts_with_sku(feed))


def last_per_product(rows: DataFrame) -> DataFrame:
    """Return the latest change per product. Extract rows have a null timestamp and change id, so they rank last."""
    return keep_first(rows, ["product_id"], [F.desc("changed_at"), F.desc("change_id")])


def best_per_sku(rows: DataFrame) -> DataFrame:
    """Return the highest-priority post per sku. Ties are broken by latest `change_id`, with extract rows last."""
    return keep_first(
        rows,
        ["sku"],
        [*(sort_key.desc() for sort_key in post_priority()), F.desc("change_id")],
    )


class MasterTable(KeyedTable):
    """The workspace table `master`, with one row per ERP product."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "master", "product_id", last_per_product)

    def start_from(self, master: DataFrame) -> None:
        self.reset(master.selectExpr(*ERP_COLUMNS, *EXTRACT_CDC_DEFAULTS))

    def apply_messages(self, feed: DataFrame) -> None:
        self.apply(clean_erp_messages(feed).drop("sent_at"))

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .where("NOT is_deleted")
            .selectExpr(*ERP_COLUMNS, "change_id AS last_change_id")
        )


class ListingTable(KeyedTable):
    """The workspace table `listing`, with one row per sku."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "listing", "sku", best_per_sku)

    def start_from(self, listing: DataFrame) -> None:
        self.reset(listing.selectExpr(*LISTING_COLUMNS, "NULL::bigint AS change_id"))

    def apply_messages(self, feed: DataFrame) -> None:
        self.apply(clean_web_messages(feed).drop("sent_at"))

    def read(self) -> DataFrame:
        return (
            super().read().selectExpr(*LISTING_COLUMNS, "change_id AS last_change_id")
        )


def split_by_sent_at(feed: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split a stored feed into equal `sent_at` intervals, using filters that are pushed down to the file scan."""
    for span in TimeSpan.of(feed, "sent_at").split(batches):
        yield feed.where(span.holds("sent_at"))


def upsert_master(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Apply the ERP feed's inserts, updates and deletes to the stored product master in batches.

    The first run initialises the master from the monthly extract. Returns the non-deleted products, each
    with the `last_change_id` that set its values.
    """
    master = MasterTable(Workspace(spark, output_dir))
    if not master.exists():
        master.start_from(clean_master(spark, source_dir))
    for batch in split_by_sent_at(
        read_source(spark, source_dir, "erp_changes"), batches
    ):
        master.apply_messages(batch)
    return master.read()


def upsert_listing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the shop feed's posts into the stored listing in batches and return the listing.

    The first run initialises the listing from the monthly extract. Posts are deduplicated by the same rule as
    in cleaning, so neither a new attachment nor a restored old version overwrites a newer product post.
    """
    listing = ListingTable(Workspace(spark, output_dir))
    if not listing.exists():
        listing.start_from(build_listing(read_source(spark, source_dir, "raw_web")))
    for batch in split_by_sent_at(
        read_source(spark, source_dir, "web_changes"), batches
    ):
        listing.apply_messages(batch)
    return listing.read()
