"""Publish views to the Spark catalog so that they are visible to all sessions."""

from pyspark.sql import SparkSession

from tillhouse.functions.sql_text import identifier, string_literal
from tillhouse.scratch import get_checkpoint_folder


def create_or_replace_view(
    spark: SparkSession, name: str, query: str, comment: str = ""
) -> None:
    """Create or replace the view ``schema.view``. Only its SQL is stored, not its data."""
    schema, view = name.split(".")
    location = string_literal(
        f"{get_checkpoint_folder(spark)}/tillhouse-schemas/{schema}"
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} LOCATION {location}")
    target = f"{identifier(schema)}.{identifier(view)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {target} COMMENT {string_literal(comment)} AS {query}"
    )
