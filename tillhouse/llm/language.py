"""Nearest-centroid language identification with several centroids per language."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    make_list_array,
    get_parent_indices,
    is_run_start,
    make_struct_array,
)
from tillhouse.llm.batches import Columns, as_text, map_texts, make_text_udf
from tillhouse.llm.words import SPACE

UNDETERMINED = "und"

NGRAM_LENGTHS = (2, 3, 4)
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
MAX_CENTROIDS = 1024

# IDF smoothing: add this fraction of the document count to every document frequency. Otherwise rare
# n-grams from a name or a typo would outweigh the words of a short text.
_SMOOTHING_SHARE = 0.1

_LETTER = r"\p{L}"
_NON_WORD_PATTERN = "[!-~]*[0-9@][!-~]*"

_KMEANS_ITERATIONS = 8
_LENGTH_BANDS = 32
_SIMILARITY_STEPS = 200
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramVectors:
    """Sparse vectors of hashed character n-grams in CSR layout. Text t starts at ``bounds[t]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def weighted(self, idf: np.ndarray) -> "NgramVectors":
        """Convert counts to L2-normalized TF-IDF vectors, using the count's square root as TF."""
        values = np.sqrt(self.values, dtype=np.float32) * idf[self.features]
        for start, end in pairwise(self.bounds):
            values[start:end] /= np.linalg.norm(values[start:end])
        return replace(self, values=values)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        spans = pairwise(self.bounds)
        return np.array(
            [self.values[a:b] @ matrix.take(self.features[a:b], 0) for a, b in spans]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one unit-norm column in ``centroids`` per entry of ``languages``.

    Short texts score low against every centroid regardless of language, so ``floors`` holds a
    cosine similarity threshold per length band. A text's band is the bit length of its letter count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``rejected`` and ``n_letters`` per text.

        The score is the whole text's cosine similarity to the nearest centroid, with ties broken
        alphabetically by language. A text that scores too low keeps its predicted language but is
        marked ``rejected``. A null text or one without letters is rejected as ``und`` with score 0,
        as is every text if the model has no centroids.
        """
        schema = "struct<lang_pred: string, score: double, rejected: boolean, n_letters: long>"
        return make_text_udf(self._identify, schema)(text)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rows whose text is rejected, preserving all columns."""
        return docs.filter(~self.identify("text").rejected)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        ngram_counts, letter_counts = count_ngrams(texts)
        # Pad with a fallback column, which argmax only selects when there are no centroids.
        cosines = np.pad(
            ngram_counts.weighted(self.idf).times(self.centroids), ((0, 0), (0, 1))
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        nearest_idx = np.where(has_letter, cosines.argmax(axis=1), len(self.languages))
        scores = np.minimum(cosines.max(axis=1), 1)
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(nearest_idx),
            score=scores,
            rejected=scores <= self.floors[np.frexp(letter_counts)[1]],
            n_letters=letter_counts,
        )


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.35,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Document frequencies are computed over all labelled documents. Each language's centroids are
    fitted by spherical k-means on at most ``sample_per_language`` distinct texts, sampled by hash.
    Finally, all labelled documents are scored to calibrate the thresholds: a text is rejected
    unless its score exceeds ``tolerance`` times the median for documents of similar length.

    Rows with a null ``lang`` or no letters are ignored, and no other column is read. Duplicate rows
    count towards the statistics but are deduplicated in the sample. Empty input gives a model that
    rejects everything. Each centroid takes 256 KiB, and a ``ValueError`` is raised if the labels
    would need more than ``MAX_CENTROIDS`` centroids.
    """
    labelled = docs.select(F.col("lang").cast("string"), as_text("text").alias("text"))
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    sample = _sample_per_language(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _compute_idf(labelled)

    def fit_centroids(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("draw")
        features, values = (
            vectors[name].combine_chunks() for name in ("features", "values")
        )
        csr_arrays = features.flatten(), values.flatten(), features.offsets
        centroids = spherical_kmeans(
            NgramVectors(*map(np.asarray, csr_arrays)), centroids_per_language
        )
        return pa.table(
            {"lang": vectors["lang"][:1], "centroids": [centroids.T.tobytes()]}
        )

    by_language = _compute_tfidf_vectors(sample, idf).groupBy("lang")
    clusters = by_language.applyInArrow(fit_centroids, "lang string, centroids binary")
    lang_centroids = [
        (row.lang, centroid)
        for row in sorted(clusters.collect())
        for centroid in np.frombuffer(row.centroids, np.float32).reshape(-1, FEATURES)
    ]
    centroids = np.array(
        [centroid for _, centroid in lang_centroids], np.float32
    ).reshape(-1, FEATURES)
    languages = tuple(language for language, _ in lang_centroids)
    model = LanguageModel(idf, centroids.T.copy(), languages, np.zeros(_LENGTH_BANDS))
    return replace(model, floors=tolerance * _compute_median_cosines(labelled, model))


def count_ngrams(texts: pa.Array) -> tuple[NgramVectors, np.ndarray]:
    """Return the n-gram counts and letter count of each lowercased text.

    Tokens such as email addresses and keys are not language-specific and are removed. Each run of
    non-letters collapses to one space, so punctuation only marks word boundaries.
    """
    cleaned = pc.utf8_lower(pc.replace_substring_regex(texts, _NON_WORD_PATTERN, " "))
    padded = [f" {text} " for text in cleaned.to_pylist()]
    codepoints = np.frombuffer(
        "".join(padded).encode(f"utf-32-{sys.byteorder[0]}e"), np.uint32
    )
    is_letter = ((codepoints | 0x20) - ord("a")) < 26
    non_ascii_idx = np.flatnonzero(codepoints > 0x7F)
    is_letter[non_ascii_idx] = np.strings.isalpha(codepoints[non_ascii_idx].view("U1"))
    starts = np.cumsum([0, *map(len, padded[:-1])])
    letter_counts = np.add.reduceat(is_letter, starts, dtype=np.int32)

    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    codepoints = np.maximum(codepoints * is_letter, SPACE).compress(keep_mask)
    sizes = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    parent_keys = np.repeat(text_keys[:-1], sizes)
    ends = np.cumsum(sizes)

    hashes, keys = np.zeros_like(codepoints), []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes + np.roll(codepoints, 1 - length)) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            keys.append(parent_keys | hashes >> (32 - FEATURE_BITS))
        # N-grams that would cross a text boundary get a sentinel key and are dropped below.
        parent_keys[np.maximum(ends - length, 0)] = text_keys[-1]
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    bounds = np.searchsorted(keys, text_keys)
    features = (keys[: bounds[-1]] & (FEATURES - 1)).astype(np.intp)
    return NgramVectors(features, counts[: bounds[-1]], bounds), letter_counts


def spherical_kmeans(vectors: NgramVectors, k: int) -> np.ndarray:
    """Return up to ``k`` unit-norm centroids as columns, using round-robin initialization."""
    row_indices = get_parent_indices(np.diff(vectors.bounds))
    assignments = np.arange(len(vectors.bounds) - 1) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_idx = vectors.features * k + assignments[row_indices]
        sums = np.bincount(flat_idx, vectors.values, FEATURES * k).reshape(FEATURES, k)
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(
            sums[:, norms > 0] / norms[norms > 0], np.float32
        )
        if norms.any():
            assignments = vectors.times(centroids).argmax(axis=1)
    return centroids


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts, _ = count_ngrams(batch["text"])
        # Append an extra feature that holds the total document count.
        doc_freqs = np.append(
            np.bincount(counts.features, minlength=FEATURES), len(batch)
        )
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "documents": doc_freqs[doc_freqs > 0],
        }

    batch_counts = map_texts(
        labelled.select("text"), count_doc_freqs, "feature int, documents long"
    )
    totals = (
        batch_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    doc_freqs += 1 + _SMOOTHING_SHARE * doc_freqs[-1]
    return (np.log(doc_freqs[-1] / doc_freqs[:-1]) + 1).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, by lowest hash (``draw``).

    Rows are pre-filtered by a per-language cutoff, so little more than the sample is shuffled.
    """
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    cutoff = F.greatest(1.25 * sample_size / F.count("*"), F.min("draw"))
    cutoffs = hashed.groupBy("lang").agg(cutoff).take(max_languages + 1)
    if len(cutoffs) > max_languages:
        raise ValueError(
            f"a model has room for {max_languages} languages, but lang has more values"
        )
    cutoff_map = F.create_map(*(F.lit(value) for row in cutoffs for value in row))
    filtered = hashed.filter(
        F.col("draw") <= cutoff_map.cast("map<string, double>")[F.col("lang")]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        filtered.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sample_size)
    )


def _compute_tfidf_vectors(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def vectorize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        tfidf = count_ngrams(batch["text"])[0].weighted(idf)
        yield {
            "lang": batch["lang"],
            "draw": batch["draw"],
            "features": make_list_array(tfidf.bounds, tfidf.features),
            "values": make_list_array(tfidf.bounds, tfidf.values),
        }

    schema = "lang string, draw double, features array<int>, values array<float>"
    return map_texts(sample, vectorize_batch, schema)


def _compute_median_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the median cosine per length band, capped so that no band exceeds a longer one."""
    scored = labelled.select(model.identify("text").alias("result")).select("result.*")
    band = F.length(F.bin("n_letters")).alias("band")
    score_bin = F.floor(F.col("score") * _SIMILARITY_STEPS).alias("step")
    histograms = defaultdict(lambda: np.zeros(_SIMILARITY_STEPS + 1))
    for row in scored.groupBy(band, score_bin).count().collect():
        histograms[row.band][row.step] = row["count"]

    medians = np.zeros(_LENGTH_BANDS)
    for band_idx in range(min(histograms, default=_LENGTH_BANDS), _LENGTH_BANDS):
        cumulative_counts = histograms[band_idx].cumsum()
        median = (
            np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)
            / _SIMILARITY_STEPS
        )
        medians[band_idx] = median if cumulative_counts[-1] else medians[band_idx - 1]
    return np.minimum.accumulate(medians[::-1])[::-1]
