"""Reports that run each operator over a full table in a data folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text), each at
``<name>.parquet``. Large operator outputs are reported as checksums so that runs are easy to
compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat_layouts import normalize_turns
from tillhouse.llm.chat_template import ChatTemplate, format_conversations
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.digest_index import DigestIndex
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.packing import pack_examples
from tillhouse.llm.quality import fit_quality_model
from tillhouse.llm.secret_scan import ENTROPY_KIND, PATTERNS, scan_secrets
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.token_counts import count_section_tokens, split_sentence_sections
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.files import escape_glob

END_OF_DOCUMENT_ID = 1
SHARDS = 40


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    join = JaccardJoin(shingle_words=3, similarity=0.9)
    return join.components(read_corpus_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate documents with a new digest index and report which copy is kept for each."""
    index = DigestIndex(spark, create_scratch_folder(spark, "index"))
    dedup_results = index.admit(read_corpus_table(spark, folder, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's match count per pattern, a checksum of the matches, and all spans.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_matches = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return scan_secrets(
        read_corpus_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            count_matches(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PATTERNS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, holding out a third of the labels from training."""
    held_out = _in_fold(1, of=3)
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    score = model.assess("text").score
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, then parse and summarize the output.

    SHA-256 digests of parts cannot be combined, so each conversation is formatted whole.
    """
    template, text = ChatTemplate(), F.col("text")
    record = F.to_variant_object(F.struct("role", "text"))
    records = normalize_turns(conversations, record, position="turn")
    parsed = format_conversations(records, template, part_positions=None).select(
        "conv_id",
        template.read_turns(text).alias("turns"),
        template.read_loss_text(text, F.col("loss_spans")).alias("loss_text"),
        F.length(text).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk when packed into 2048-token sequences."""
    docs = read_corpus_table(spark, folder, "documents")
    return pack_examples(docs, end_id=END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, holding out a quarter of them from training."""
    held_out = _in_fold(2, of=4)
    docs = read_corpus_table(spark, folder, "documents")
    result = fit_language_model(docs.filter(~held_out)).identify("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), result.alias("result")
    )
    return predictions.select("doc_id", "held_out", "result.*")


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per sentence, assigning each token to the sentence it overlaps most."""
    docs = read_corpus_table(spark, folder, "documents")
    counts = count_section_tokens(docs, split_sentence_sections("text"))
    return counts.withColumn("tokens", F.col("tokens").cast("long"))


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a slot in one of 40 shards.

    ``law`` names the balancing strategy: equal bytes per shard. Adding a shard would move every
    boundary, so ``grown_shard`` is left null.
    """
    return assign_shards(
        read_corpus_table(spark, folder, "documents"), shards=SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
