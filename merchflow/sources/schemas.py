"""Column names and types of every source.

`row_no` is a row's position in the source data and is the tiebreaker for deduplication.
Timestamps have no time zone: they are in the shop's local time unless the column name ends in `_gmt`.
"""

ERP_COLUMNS = {
    "product_id": "bigint",
    "onsale_web": "int",
    "price": "double",
    "stock_quantity": "int",
    "stock_status": "string",
}

ERP_VALUE_COLUMNS = [name for name in ERP_COLUMNS if name != "product_id"]

BRIDGE_COLUMNS = {"product_id": "bigint", "id_web": "string"}

# Columns of the web shop's post export, in export order.
POST_COLUMNS = {
    "sku": "string",
    "virtual": "int",
    "downloadable": "int",
    "rating_count": "int",
    "average_rating": "double",
    "total_sales": "int",
    "tax_status": "string",
    "tax_class": "string",
    "post_author": "bigint",
    "post_date": "timestamp_ntz",
    "post_date_gmt": "timestamp_ntz",
    "post_content": "string",
    "post_title": "string",
    "post_excerpt": "string",
    "post_status": "string",
    "comment_status": "string",
    "ping_status": "string",
    "post_password": "string",
    "post_name": "string",
    "post_modified": "timestamp_ntz",
    "post_modified_gmt": "timestamp_ntz",
    "post_content_filtered": "string",
    "post_parent": "bigint",
    "guid": "string",
    "menu_order": "int",
    "post_type": "string",
    "post_mime_type": "string",
    "comment_count": "int",
}

_EXTRACT_METADATA_COLUMNS = {"row_no": "bigint"}
_ARCHIVE_METADATA_COLUMNS = {"row_no": "bigint", "extract_date": "date"}


def _get_post_columns(*names: str) -> dict[str, str]:
    return {name: POST_COLUMNS[name] for name in names}


SCHEMAS = {
    "raw_erp": _EXTRACT_METADATA_COLUMNS | ERP_COLUMNS,
    "raw_liaison": _EXTRACT_METADATA_COLUMNS | BRIDGE_COLUMNS,
    "raw_web": _EXTRACT_METADATA_COLUMNS | POST_COLUMNS,
    "erp_files": _EXTRACT_METADATA_COLUMNS
    | {"file_name": "string", "line_text": "string"},
    "erp_archive": _ARCHIVE_METADATA_COLUMNS | ERP_COLUMNS,
    "liaison_archive": _ARCHIVE_METADATA_COLUMNS | BRIDGE_COLUMNS,
    "web_archive": _ARCHIVE_METADATA_COLUMNS
    | _get_post_columns("sku", "post_type", "post_modified", "total_sales"),
    "purchase_prices": _EXTRACT_METADATA_COLUMNS
    | {"price_month": "date", "product_id": "bigint", "purchase_price": "double"},
    "erp_changes": {
        "change_id": "bigint",
        "product_id": "bigint",
        "is_deleted": "boolean",
        **ERP_COLUMNS,
        "changed_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
    },
    "web_changes": {
        "change_id": "bigint",
        **_get_post_columns(
            "sku", "post_type", "post_title", "total_sales", "post_modified"
        ),
        "sent_at": "timestamp_ntz",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
