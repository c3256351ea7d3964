"""DuckDB reference queries for the ``menu`` jobs."""

LISTING_BY_ID = "FROM menu WHERE menu_id = 10007"

WARM_SNACK_COUNT = """
SELECT count(*) AS item_count FROM menu
WHERE item_category = 'Snack' AND item_subcategory = 'Warm Option'
"""

MAX_PRICE_BY_SUBCATEGORY = """
SELECT item_subcategory, max(sale_price_usd) AS max_sales_price FROM menu GROUP BY ALL
"""

MEDIAN_PROFIT_BY_ITEM = """
SELECT menu_item_name, median((sale_price_usd - cost_of_goods_usd)::DECIMAL(38,6)) AS profit_usd
FROM menu GROUP BY ALL
"""

ITEMS_OF_BRAND = (
    "SELECT menu_item_name FROM menu WHERE truck_brand_name = 'Polar Ladle'"
)

WHOLE_DOLLAR_PROFIT = """
SELECT menu_item_name, (sale_price_usd - cost_of_goods_usd)::DECIMAL(38,0) AS profit
FROM menu WHERE truck_brand_name = 'Polar Ladle' AND menu_item_name = 'Mango Sticky Rice'
"""

PRICE_EXTREMES = """
SELECT min(sale_price_usd)::DECIMAL(5,2) AS min_price,
       max(sale_price_usd)::DECIMAL(5,2) AS max_price,
       (max(sale_price_usd) * 1.35)::DECIMAL(5,2) AS max_price_converted
FROM menu
"""

CLAMPED_PRICES = """
SELECT if(sale_price_usd IS NULL, NULL, greatest(4, least(11, sale_price_usd))) AS binned_price,
       sale_price_usd
FROM menu
"""

_PRICES = "SELECT menu_item_name AS item, sale_price_usd AS price FROM menu"
PRICES_ABOVE_FLOOR = f"{_PRICES} WHERE price > 15"
MATCHING_PRICES_ABOVE_FLOOR = (
    f"{PRICES_ABOVE_FLOOR} AND contains(lower(item), 'chicken')"
)
PRICES_BELOW_CEILING = f"{_PRICES} WHERE price < 3"
