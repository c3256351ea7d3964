"""Score document quality with attention pooling over passages."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import attention
from tillhouse.llm.arrays import (
    lengths_to_bounds,
    distinct,
    make_list_array,
    get_parent_indices,
    concat_ranges,
    is_run_start,
    make_struct_array,
)
from tillhouse.llm.batches import select_id_and_text, make_text_udf
from tillhouse.llm.words import TokenizedTexts, compute_window_hashes
from tillhouse.scratch import materialize

PASSAGE_WORDS = 64

# Byte categories used as passage features. All other bytes, including non-ASCII, share a category.
_BYTE_KINDS = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
_KIND_OF_BYTE = bytes(
    next(
        (
            category
            for category, chars in enumerate(_BYTE_KINDS, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_SCALAR_FEATURES = 5
FEATURES = len(_BYTE_KINDS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + _SCALAR_FEATURES


@dataclass(frozen=True)
class QualityModel:
    layers: attention.Layers
    passage_words: int = PASSAGE_WORDS

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the quality ``score`` (0 to 1) and per-passage ``attention`` weights.

        The score depends only on the text and uses every passage, with no truncation. A null or
        empty text is treated as a single empty passage.
        """
        return make_text_udf(
            self._assess, "struct<score: double, attention: array<float>>"
        )(text)

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        features, bounds = extract_passage_features(texts, self.passage_words)
        output = attention.forward(self.layers, features, bounds)
        return make_struct_array(
            score=output.scores,
            attention=make_list_array(bounds, output.attention[:, 0]),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    passage_words: int = PASSAGE_WORDS,
    sample_documents: int = 8_000,
    sample_passages: int = 120_000,
    max_doc_fraction: float = 0.1,
) -> QualityModel:
    """Train passage attention and quality scoring from document-level labels only.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_col``. Whole documents are sampled
    in order of id hash until there are ``sample_documents`` or the next one would exceed the
    ``sample_passages`` budget. A document that needs more than ``max_doc_fraction`` of that budget
    is skipped so it cannot dominate the sample. Features are extracted on the executors, and only
    the feature vectors (0.5 KiB per passage) are collected to the driver for training.

    Null labels, null ids and labels with no matching document are ignored. Duplicate rows count
    once, and conflicting labels are averaged. With no labels or empty input tables, the model
    scores every text 0.5.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("target")
    )
    texts = select_id_and_text(docs)
    targets = (
        typed_labels.dropna().groupBy("doc_id").agg(F.avg("target").alias("target"))
    )
    matched_targets = targets.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_targets = (
        matched_targets.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(sample_documents)
    )

    def featurize(batch: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(batch, passage_words)
        return make_list_array(bounds * FEATURES, features.ravel())

    features = make_text_udf(featurize, "array<float>")("text").alias("features")
    sampled_docs = texts.join(F.broadcast(sampled_targets), "doc_id").distinct()
    bags = sampled_docs.select(
        "draw", F.xxhash64("text").alias("variant"), "target", features
    )
    bags = materialize(
        bags.withColumn("passages", F.size("features") / FEATURES), "bags"
    )
    sort_cols = ["draw", "variant"]
    eligible_bags = bags.filter(F.col("passages") <= max_doc_fraction * sample_passages)
    bag_sizes = (
        eligible_bags.select(*sort_cols, "passages")
        .orderBy(*sort_cols)
        .limit(sample_documents)
    )
    running_totals = bag_sizes.select(
        *sort_cols, F.sum("passages").over(Window.orderBy(*sort_cols)).alias("reached")
    )
    within_budget = F.broadcast(
        running_totals.filter(F.col("reached") <= sample_passages)
    )
    sample = bags.join(within_budget, sort_cols).toArrow().sort_by("reached")

    layers = attention.train(
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES),
        lengths_to_bounds(sample["passages"].to_numpy()),
        sample["target"].to_numpy(),
    )
    return QualityModel(layers, passage_words)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row bounds of each text.

    Each text is split into the fewest near-equal passages of at most ``passage_words`` words. The
    features are the distributions of byte categories, word lengths and word hash buckets, three
    repetition metrics, and the lengths of the passage and its text.
    """
    words = TokenizedTexts(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    bounds = lengths_to_bounds(passage_counts)
    text_indices = get_parent_indices(passage_counts)
    positions = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    word_offsets = (
        words.bounds[text_indices]
        + positions * words.counts[text_indices] // passage_counts[text_indices]
    )
    word_counts = np.diff(word_offsets, append=words.bounds[-1])
    passage_indices = get_parent_indices(word_counts)
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[bounds[:-1]] = words.utf8.bounds[:-1]
    byte_counts = np.diff(byte_offsets, append=words.utf8.bounds[-1])

    def compute_word_fraction(selected_indices: np.ndarray) -> np.ndarray:
        return np.bincount(selected_indices, minlength=len(word_counts)) / np.maximum(
            word_counts, 1
        )

    hashes = words.hashes()
    byte_categories = np.frombuffer(
        words.utf8.data.tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
    columns = [
        np.sqrt(
            _compute_proportions(byte_categories, byte_counts, len(_BYTE_KINDS) + 1)
        ),
        np.sqrt(_compute_proportions(length_bins, word_counts, _WORD_LENGTHS)),
        _compute_proportions(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.uint8),
            word_counts,
            _WORD_BUCKETS,
        ),
        compute_word_fraction(
            passage_indices[~is_run_start(words.owners << 32 | words.codes)]
        ),
        compute_word_fraction(distinct(passage_indices << 32 | words.codes) >> 32),
        compute_word_fraction(passage_indices[_find_repeated_phrases(words, hashes)]),
        word_counts / passage_words,
        np.log1p(words.counts[text_indices]) / 10,
    ]
    return np.column_stack(columns).astype(np.float32), bounds


def _compute_proportions(
    values: np.ndarray, group_sizes: np.ndarray, num_categories: int
) -> np.ndarray:
    """Return the proportion of each category within consecutive groups of ``values``."""
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * num_categories, group_sizes) + values
    )
    counts = np.bincount(
        flat_indices, minlength=len(group_sizes) * num_categories
    ).reshape(-1, num_categories)
    return counts / np.maximum(group_sizes, 1)[:, None]


def _find_repeated_phrases(
    words: TokenizedTexts, hashes: np.ndarray, ngram_size: int = 3
) -> np.ndarray:
    """Return the starting word index of each n-gram that occurs more than once in its text."""
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - ngram_size + 1, 0)
    )
    ngram_hashes = (
        compute_window_hashes(hashes, ngram_size) + words.owners.astype(np.uint64)
    )[starts]
    order = np.argsort(ngram_hashes)
    is_first = is_run_start(ngram_hashes[order])
    return starts[order[~(is_first & np.roll(is_first, -1))]]
