"""DuckDB reference queries for the jobs in ``documents``."""

_PARSED_MENU = """(
SELECT *, try_cast(menu_item_health_metrics_obj AS JSON) AS document,
       document -> '$.menu_item_health_metrics[0].ingredients' AS listed
FROM menu)"""

MENU_INGREDIENTS = rf"""
SELECT menu_id, menu_item_health_metrics_obj,
       try_cast(regexp_extract(document ->> '$.menu_item_id', '^-?\d+$') AS BIGINT) AS menu_item_id,
       CASE WHEN json_type(listed) = 'ARRAY' THEN listed ->> '$[*]' END AS ingredients
FROM {_PARSED_MENU}
"""

FIRST_INGREDIENT = f"""
SELECT listed ->> '$[0]' AS first_ingredient
FROM {_PARSED_MENU} WHERE menu_item_name = 'Mango Sticky Rice'
"""

_TYPE_OF_DOCUMENT = r"""CASE
    WHEN document IS NULL THEN NULL
    WHEN json_type(document) IN ('OBJECT', 'ARRAY', 'VARCHAR', 'BOOLEAN') THEN json_type(document)
    WHEN json_type(document) = 'NULL' THEN 'NULL_VALUE'
    WHEN regexp_matches(document, '[eE]|(\d\D*){39}') THEN 'DOUBLE'
    WHEN regexp_matches(document, '\.\d*[1-9]') THEN 'DECIMAL'
    ELSE 'INTEGER'
END"""

DOCUMENT_TYPES = (
    f"SELECT DISTINCT {_TYPE_OF_DOCUMENT} AS value_type FROM {_PARSED_MENU}"
)

_KEY = r"""if(
    member.key SIMILAR TO '[^.\[\]"]*', member.key, '"' || replace(member.key, '"', '""') || '"'
)"""

DOCUMENT_PATHS = f"""
WITH RECURSIVE nodes(route, document) AS (
    SELECT '$', document FROM {_PARSED_MENU} WHERE document IS NOT NULL
    UNION ALL
    SELECT route || if(json_type(document) = 'ARRAY', '[]', '.' || {_KEY}), member.value
    FROM (FROM nodes WHERE json_type(document) IN ('OBJECT', 'ARRAY')), json_each(document) member
)
SELECT route AS path, {_TYPE_OF_DOCUMENT} AS value_type, count(*) AS occurrences
FROM nodes GROUP BY ALL
"""

TYPED_AND_DOUBLED_COSTS = """
SELECT cost_of_goods_usd AS cost_of_goods,
       CASE cost_of_goods = floor(cost_of_goods)
           WHEN true THEN 'INTEGER' WHEN false THEN 'DECIMAL' END AS value_type,
       cost_of_goods + cost_of_goods AS doubled
FROM menu
"""

INGREDIENT_DEMAND = f"""
WITH recipes AS (
    SELECT menu_item_id,
           unnest(list_distinct(
               [e ->> '$' FOR e IN json_extract(listed, '$[*]') IF json_type(e) = 'VARCHAR']
           )) AS ingredient
    FROM {_PARSED_MENU}
)
SELECT date_trunc('month', order_ts)::DATE AS order_month, ingredient,
       count(*) AS line_count, sum(quantity)::BIGINT AS portions
FROM order_detail JOIN order_header USING (order_id) JOIN recipes USING (menu_item_id)
WHERE order_ts IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""
