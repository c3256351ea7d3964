"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last filter the documents without changing their schema. Null and duplicate handling is
defined by each stage's underlying operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import without_contaminated
from tillhouse.llm.digest_index import DigestIndex
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.packing import pack_examples
from tillhouse.llm.queries import END_OF_DOCUMENT_ID, read_corpus_table
from tillhouse.scratch import materialize_result, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop texts that match no known language.

    Null texts and texts without letters are dropped. A null ``lang`` or ID does not exclude a row,
    and duplicates are preserved. If no row has a ``lang`` label, the result is empty.
    """
    return fit_language_model(docs).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Null text is treated as an empty string, and null IDs rank lowest.
    """
    return DigestIndex(spark, create_scratch_folder(spark, "index")).without_copies(
        docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Rows with no words or a null ID are never linked and are kept, with identical rows deduplicated.
    Different texts that share an ID are kept or dropped together.
    """
    return JaccardJoin(shingle_words=5, similarity=0.8).without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words of one.

    Only the text is checked, so null texts, empty texts and uncontaminated duplicates are kept.
    """
    return without_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return token ID chunks with their positions in 2048-token sequences.

    Every row is packed regardless of its ID. Null or empty text yields only the end token.
    """
    return pack_examples(docs, end_id=END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and read back by the next stage. Intermediate
    output is deleted once the next stage's result has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_result(
            lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)
