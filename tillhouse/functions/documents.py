"""JSON documents as VARIANT values: strict parsing, path extraction and runtime type names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier

TYPE_NAMES = {"BIGINT": "INTEGER", "STRING": "VARCHAR", "VOID": "NULL_VALUE"}


def parse_json_document_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` to a VARIANT, or null unless it is exactly one JSON value.

    ``try_parse_json`` stops after the first value and so accepts ``{} junk``. No trailing content
    is valid inside both an array and an object, so the input must parse when wrapped in each.
    """
    array_sql = f"try_parse_json(concat('[', {expr}, ']'))"
    object_sql = f"""try_parse_json(concat('{{"v":', {expr}, '}}'))"""
    return f"if({array_sql} IS NULL, NULL, variant_get({object_sql}, '$.v', 'variant'))"


def parse_json_document(column_name: str) -> Column:
    """Parse a JSON string column, returning null for invalid JSON or duplicate object keys."""
    return F.expr(parse_json_document_sql(identifier(column_name)))


def get_variant_column(df: DataFrame, column_name: str) -> Column:
    """Return a column as VARIANT, parsing it from a JSON string if necessary."""
    is_variant = dict(df.dtypes)[column_name] == "variant"
    return F.col(column_name) if is_variant else parse_json_document(column_name)


def serialize_variant_columns(df: DataFrame) -> DataFrame:
    """Serialize all VARIANT columns to JSON strings so they can be compared and grouped."""
    variant_columns = [name for name, type_name in df.dtypes if type_name == "variant"]
    return df.withColumns({name: F.to_json(name) for name in variant_columns})


def get_variant_type(value: Column) -> Column:
    """Return OBJECT, ARRAY, VARCHAR, BOOLEAN, INTEGER, DECIMAL, DOUBLE or NULL_VALUE (JSON null)."""
    # Chained replacements traverse the document once; a CASE would traverse it once per branch.
    spark_type = F.regexp_replace(
        F.schema_of_variant(value), r"\ADECIMAL\(\d+,0\)", "BIGINT"
    )
    type_name = F.regexp_extract(spark_type, r"\A[A-Z_]+", 0)
    for spark_name, mapped_name in TYPE_NAMES.items():
        type_name = F.replace(type_name, F.lit(spark_name), F.lit(mapped_name))
    return type_name


def extract_text(document: Column, path: str) -> Column:
    """Extract a string unquoted or any other value as compact JSON; null if ``path`` is missing."""
    return F.try_variant_get(document, path, "string")


def extract_integer(document: Column, path: str) -> Column:
    """Extract an integer or integer string as a bigint. Fractions become null, not truncated."""
    text = extract_text(document, path)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def extract_text_array(document: Column, path: str) -> Column:
    """Extract an array with elements formatted as in ``extract_text``; null for non-arrays."""
    return F.try_variant_get(document, path, "array<string>")


def extract_string_elements(document: Column, path: str) -> Column:
    """Extract only the JSON string elements of an array; null for non-arrays."""
    elements = F.try_variant_get(document, path, "array<variant>")
    strings = F.filter(
        elements, lambda element: F.schema_of_variant(element) == "STRING"
    )
    return strings.cast("array<string>")
