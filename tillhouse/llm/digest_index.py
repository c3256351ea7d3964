"""Exact deduplication against a persistent index of text digests, using only Spark SQL."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import string_literal
from tillhouse.llm.batches import as_text, select_id_and_text
from tillhouse.llm.groups import join_salted, to_keyed_rows, row_key
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import FileStore


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text after lowercasing ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.unhex(F.sha2(F.when(is_ascii, F.lower(text)).otherwise(lowercased), 256))


class DigestIndex:
    """A persistent mapping from each text's ``digest`` to its retained document's id, ``keep_id``.

    The index is a Parquet table at ``path``, bucketed and sorted by digest, so new batches can be
    sort-merge joined against it without shuffling the index. ``buckets`` only applies when the
    index is created, and defaults to the number of shuffle partitions. Later sessions can reopen
    the same path. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        store = FileStore(spark, path)
        if not store.exists("layout/buckets.json"):
            buckets = buckets or get_shuffle_partitions(spark)
            store.make_folder("digests")
            store.write_new("layout/buckets.json", json.dumps(buckets))
        self.spark = spark
        self.buckets = json.loads(store.read_text("layout/buckets.json"))
        self._location = store.url("digests")

    def entries(self) -> DataFrame:
        with self._as_table() as table_name:
            return self.spark.table(table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        bucketed = digests.repartition(self.buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and flag which rows to keep.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (number of batch rows with this digest),
        ``kept`` and ``digest`` for each input row. An already indexed text retains its existing
        ``keep_id``; among new duplicates, the largest ``doc_id`` is kept. The operation is
        idempotent, even when retried after a crash partway through the append.

        Null text is treated as empty, and texts are hashed in full regardless of length. Null ids
        rank lowest. Duplicate rows are all counted and get the same result. An empty batch returns
        an empty result.
        """
        digests = select_id_and_text(docs).select(
            "doc_id", text_digest(F.col("text")).alias("digest")
        )
        digests = materialize(digests, "digests")
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize so Spark cannot push the anti-join below the aggregation, risking digest skew.
        groups = materialize(groups, "digests")
        # Materialize before writing so that a retried task cannot read this append's own output.
        new_entries = materialize(
            self.unseen(groups.select("digest", "keep_id")), "digests"
        )
        with self._as_table() as table_name:
            new_entries.repartition(self.buckets, "digest").write.insertInto(table_name)

        group_sizes = groups.drop("keep_id").repartition(self.buckets, "digest")
        indexed_groups = group_sizes.join(self.entries().hint("merge"), "digest")
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return join_salted(
            digests, indexed_groups, "digest", spread_by="doc_id"
        ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest")

    def without_copies(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its retained rows, deduplicated and with all their columns."""
        retained = self.admit(docs).filter("kept")
        keys = retained.select(
            row_key(F.col("doc_id"), F.col("digest")).alias("row_key")
        ).distinct()
        keyed_docs = to_keyed_rows(
            docs, row_key(F.col("doc_id"), text_digest(as_text("text")))
        )
        return (
            keyed_docs.dropDuplicates(["row_key"]).join(keys, "row_key").select("row.*")
        )

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield the table name.

        Spark only reads bucketing metadata from a catalog. Dropping the table preserves the files.
        """
        table_name = f"default.digest_index_{uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {string_literal(self._location)}"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
