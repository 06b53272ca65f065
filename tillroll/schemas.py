"""Input table schemas and the column groups shared by operators."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_CLOCK_TIME = TimestampNTZType()

TABLES = {
    "order_lines": _build_schema(
        order_key=_LONG,
        source_db=_TEXT,
        branch_id=_LONG,
        line_ts=_CLOCK_TIME,
        item_text=_TEXT,
        quantity=_DOUBLE,
        extended_price=_DOUBLE,
        line_deleted=_INT,
    ),
    "order_headers": _build_schema(
        order_key=_LONG,
        source_db=_TEXT,
        order_ts=_CLOCK_TIME,
        order_type_code=_INT,
        amount_due=_DOUBLE,
        sub_total=_DOUBLE,
        header_deleted=_INT,
    ),
    "branches": _build_schema(branch_id=_LONG, source_db=_TEXT, branch_name=_TEXT),
    "header_changes": _build_schema(
        change_id=_LONG,
        order_key=_LONG,
        source_db=_TEXT,
        changed_ts=_CLOCK_TIME,
        order_ts=_CLOCK_TIME,
        order_type_code=_INT,
        amount_due=_DOUBLE,
        sub_total=_DOUBLE,
        header_deleted=_INT,
    ),
    "sales_export": _build_schema(
        store=_TEXT,
        business_date=DateType(),
        hour=_INT,
        check_id=_LONG,
        order_type=_TEXT,
        product=_TEXT,
        quantity=_DOUBLE,
        sales=DecimalType(18, 6),
    ),
    "sales_csv": _build_schema(file_name=_TEXT, line_no=_LONG, raw_line=_TEXT),
    "alias_map": _build_schema(ordinal=_LONG, old_name=_TEXT, new_name=_TEXT),
    "product_map": _build_schema(
        ordinal=_LONG,
        product=_TEXT,
        product_type=_TEXT,
        category=_TEXT,
        product_group=_TEXT,
        detail=_TEXT,
    ),
    "store_map": _build_schema(
        ordinal=_LONG, store=_TEXT, region=_TEXT, ownership=_TEXT
    ),
    "lookup_sheets": _build_schema(sheet=_TEXT, line_no=_LONG, raw_line=_TEXT),
}

# Sales line columns, mapped to their headers in a sales CSV file.
SALES_LABELS = {
    "store": "Store",
    "business_date": "Date",
    "hour": "Hour",
    "check_id": "Check",
    "order_type": "Order Type",
    "product": "Product",
    "quantity": "Quantity",
    "sales": "Sales",
}
SALES_COLUMNS = tuple(SALES_LABELS)
SALES_KEYS = ("store", "business_date", "hour", "check_id", "order_type", "product")

# Order and branch IDs are unique only within a source database, so the keys are composite.
ORDER_KEY = ("source_db", "order_key")
BRANCH_KEY = ("source_db", "branch_id")

# Check header columns, in the sort order used to resolve conflicting headers.
HEADER_COLUMNS = ("store", "order_type", "business_date", "hour")

# Product and store attributes provided by the lookup tables.
TAXONOMY = ("product_type", "category", "product_group", "detail")
STORE_ATTRIBUTES = ("ownership", "region")
