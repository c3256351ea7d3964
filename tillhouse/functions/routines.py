"""Price routines defined as SQL UDFs.

Spark inlines SQL UDFs, so predicate pushdown and column pruning still apply, no Python worker
is started, and each call reads the current menu data.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tillhouse.schemas import MONEY_TYPE

# The upper bound is checked first, so it takes precedence when the bounds are reversed. A null
# value stays null and a null bound is ignored, which least() and greatest() would get wrong.
WINSORIZE = f"""
winsorize(amount {MONEY_TYPE}, upper_bound {MONEY_TYPE}, lower_bound {MONEY_TYPE}) RETURNS {MONEY_TYPE}
COMMENT 'Clamp an amount to fixed bounds'
RETURN CASE
    WHEN amount > upper_bound THEN upper_bound
    WHEN amount < lower_bound THEN lower_bound
    ELSE amount
END"""

# Raise explicitly so an overflow does not become null when ANSI mode is off.
AS_PRICE = """
as_price(amount DECIMAL(38,14)) RETURNS DECIMAL(5,2)
COMMENT 'Round to cents; an amount of 1000 or more in size is an error'
RETURN if(
    abs(amount) >= 999.995,
    raise_error(concat('price out of range: ', CAST(amount AS STRING))),
    CAST(amount AS DECIMAL(5,2))
)"""

MIN_MENU_PRICE = """
min_menu_price() RETURNS DECIMAL(5,2)
COMMENT 'The lowest sale price on the menu'
RETURN {schema}as_price((SELECT min(sale_price_usd) FROM {menu}))"""

MAX_MENU_PRICE = """
max_menu_price() RETURNS DECIMAL(5,2)
COMMENT 'The highest sale price on the menu'
RETURN {schema}as_price((SELECT max(sale_price_usd) FROM {menu}))"""

# The operands have a combined precision of 37, so their product is exact and is rounded only once.
MAX_MENU_PRICE_CONVERTED = """
max_menu_price_converted(rate DECIMAL(19,10)) RETURNS DECIMAL(5,2)
COMMENT 'The highest sale price on the menu, in another currency'
RETURN {schema}as_price(rate * CAST((SELECT max(sale_price_usd) FROM {menu}) AS DECIMAL(18,4)))"""

# Rounding the bound to the column's scale enables Parquet predicate pushdown. The extra sort keys
# reduce skew by spreading a very common price across several tasks.
MENU_PRICES_ABOVE = """
menu_prices_above(bound DECIMAL(38,8)) RETURNS TABLE (item STRING, price DECIMAL(38,4))
COMMENT 'Menu items priced strictly above a floor, highest first'
RETURN SELECT menu_item_name AS item, sale_price_usd AS price
       FROM {menu} WHERE sale_price_usd > floor(bound, 4) ORDER BY price DESC, item, menu_id"""

MENU_PRICES_BELOW = """
menu_prices_below(bound DECIMAL(38,8)) RETURNS TABLE (item STRING, price DECIMAL(38,4))
COMMENT 'Menu items priced strictly below a ceiling, highest first'
RETURN SELECT menu_item_name AS item, sale_price_usd AS price
       FROM {menu} WHERE sale_price_usd < ceil(bound, 4) ORDER BY price DESC, item, menu_id"""

PRICE_EXTREMES = (AS_PRICE, MIN_MENU_PRICE, MAX_MENU_PRICE, MAX_MENU_PRICE_CONVERTED)
ALL_ROUTINES = (WINSORIZE, *PRICE_EXTREMES, MENU_PRICES_ABOVE, MENU_PRICES_BELOW)


def register_routines(
    spark: SparkSession, routines: Iterable[str] = ALL_ROUTINES
) -> None:
    """Register routines as temporary functions that read the session's ``menu`` table or view."""
    for routine in routines:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {routine.format(menu='menu', schema='')}"
        )


def publish_routines(spark: SparkSession, schema: str) -> None:
    """Create all routines as permanent functions in ``schema``, reading from its ``menu`` view.

    Every session on the same catalog can then call them, as in ``schema.max_menu_price()``.
    """
    for routine in ALL_ROUTINES:
        definition = routine.format(menu=f"{schema}.menu", schema=f"{schema}.").lstrip()
        spark.sql(f"CREATE OR REPLACE FUNCTION {schema}.{definition}")
