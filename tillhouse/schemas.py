"""Column definitions and table schemas for the point-of-sale data model.

Tables have no key or NOT NULL constraints: any value can be null and rows can be duplicated.
Column order matters, because loads and inserts match columns by position.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, VarcharType

from tillhouse.functions.sql_text import identifier

MONEY_TYPE = "decimal(38,4)"


@dataclass(frozen=True)
class Field:
    """A column definition: its Spark type, plus constraints that the type cannot express."""

    name: str
    type: str = "string"
    max_digits: int | None = None
    max_length: int | None = None
    time_of_day: bool = False
    set_by_load: bool = False


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def fields_to_ddl(fields: Iterable[Field]) -> str:
    """Return the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"{identifier(field.name)} {field.type}" for field in fields)


def fields_from_dataframe(df: DataFrame) -> tuple[Field, ...]:
    """Return a DataFrame's columns as fields, with no constraints beyond their types."""
    return tuple(Field(name, type_name) for name, type_name in df.dtypes)


def fields_from_ddl(ddl: str) -> tuple[Field, ...]:
    """Parse DDL like ``id bigint, code varchar(3)``. Loads and inserts enforce varchar lengths."""
    return tuple(
        (
            Field(column.name, max_length=column.dataType.length)
            if isinstance(column.dataType, VarcharType)
            else Field(column.name, column.dataType.simpleString())
        )
        for column in StructType.fromDDL(ddl)
    )


# Optional trailing metadata columns, populated by the load rather than read from the file.
FILE_PATH = Field("file_path", set_by_load=True)
LOAD_RUN = Field("load_run", "int", set_by_load=True)

# Schemas of the eight raw tables. Column order matches the field order in the staged files.
COUNTRY = (
    Field("country_id", "bigint", max_digits=18),
    Field("country"),
    Field("iso_currency", max_length=3),
    Field("iso_country", max_length=2),
    Field("city_id", "bigint"),
    Field("city"),
    Field("city_population"),
)

FRANCHISE = (
    Field("franchise_id", "bigint"),
    Field("first_name"),
    Field("last_name"),
    Field("city"),
    Field("country"),
    Field("e_mail"),
    Field("phone_number"),
)

POS_LOCATION = (
    Field("location_id", "bigint"),
    Field("placekey"),
    Field("location"),
    Field("city"),
    Field("region"),
    Field("iso_country_code"),
    Field("country"),
)

MENU_LISTING = (
    Field("menu_id", "bigint"),
    Field("menu_type_id", "bigint"),
    Field("menu_type"),
    Field("truck_brand_name"),
    Field("menu_item_id", "bigint"),
    Field("menu_item_name"),
    Field("item_category"),
    Field("item_subcategory"),
    Field("cost_of_goods_usd", MONEY_TYPE),
    Field("sale_price_usd", MONEY_TYPE),
)
MENU_DOCUMENT = "menu_item_health_metrics_obj"
MENU = (*MENU_LISTING, Field(MENU_DOCUMENT, "variant"))

TRUCK = (
    Field("truck_id", "bigint"),
    Field("menu_type_id", "bigint"),
    Field("primary_city"),
    Field("region"),
    Field("iso_region"),
    Field("country"),
    Field("iso_country_code"),
    Field("franchise_flag", "bigint"),
    Field("year", "bigint"),
    Field("make"),
    Field("model"),
    Field("ev_flag", "bigint"),
    Field("franchise_id", "bigint"),
    Field("truck_opening_date", "date"),
)

ORDER_HEADER = (
    Field("order_id", "bigint"),
    Field("truck_id", "bigint"),
    Field("location_id", "double"),
    Field("customer_id", "bigint"),
    Field("discount_id"),
    Field("shift_id", "bigint"),
    Field("shift_start_time", time_of_day=True),
    Field("shift_end_time", time_of_day=True),
    Field("order_channel"),
    Field("order_ts", "timestamp_ntz"),
    Field("served_ts"),
    Field("order_currency", max_length=3),
    Field("order_amount", MONEY_TYPE),
    Field("order_tax_amount"),
    Field("order_discount_amount"),
    Field("order_total", MONEY_TYPE),
)

ORDER_DETAIL = (
    Field("order_detail_id", "bigint"),
    Field("order_id", "bigint"),
    Field("menu_item_id", "bigint"),
    Field("discount_id"),
    Field("line_number", "bigint"),
    Field("quantity", "bigint", max_digits=5),
    Field("unit_price", MONEY_TYPE),
    Field("price", MONEY_TYPE),
    Field("order_item_discount_amount"),
)

CUSTOMER_LOYALTY = (
    Field("customer_id", "bigint"),
    Field("first_name"),
    Field("last_name"),
    Field("city"),
    Field("country"),
    Field("postal_code"),
    Field("preferred_language"),
    Field("gender"),
    Field("favourite_brand"),
    Field("marital_status"),
    Field("children_count"),
    Field("sign_up_date", "date"),
    Field("birthday_date", "date"),
    Field("e_mail"),
    Field("phone_number"),
)

# Raw-layer tables, as loaded from the stage.
RAW_TABLES = {
    "country": COUNTRY,
    "franchise": FRANCHISE,
    "pos_location": POS_LOCATION,
    "menu": MENU,
    "truck": TRUCK,
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "customer_loyalty": CUSTOMER_LOYALTY,
}

ORDER_CHANGES = (
    Field("change_id", "bigint"),
    Field("statement_id"),
    Field("committed_at", "timestamp_ntz"),
    Field("op"),
    *ORDER_HEADER,
)

STAGE_LINES = (
    Field("file_path"),
    Field("line_no", "bigint"),
    Field("staged_at", "timestamp_ntz"),
    Field("line_text"),
)

COPY_HISTORY = (
    Field("file_name"),
    Field("table_name"),
    Field("last_load_time", "timestamp_ntz"),
    Field("status"),
    Field("error_count", "bigint"),
)

# Parquet tables in a data folder, where the menu document is still an unparsed JSON string.
SOURCE_TABLES = {
    **RAW_TABLES,
    "menu": (*MENU_LISTING, Field(MENU_DOCUMENT)),
    "order_changes": ORDER_CHANGES,
    "stage_lines": STAGE_LINES,
    "copy_history": COPY_HISTORY,
}
