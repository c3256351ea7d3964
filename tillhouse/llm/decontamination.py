"""Find and remove benchmark text in training documents, with an FM-index per training shard."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    distinct,
    make_list_array,
    get_parent_indices,
    concat_ranges,
    is_run_start,
    make_struct_array,
)
from tillhouse.llm.batches import (
    BATCH_BYTES,
    as_text,
    select_id_and_text,
    make_text_udf,
)
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.spans import replace_spans
from tillhouse.llm.words import TokenizedTexts
from tillhouse.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 * 2**20

# A word is a run of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_HITS_TYPE = """struct<
    n_words: long,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>,
    item_ids: array<string>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every document word covered by a match of a benchmark window (word n-gram).

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. Matching ignores ASCII case and ASCII
    punctuation. For each row, returns ``doc_id``, ``n_words``, ``n_hit`` (flagged word count),
    ``item_ids`` (sorted strings), the merged ``spans`` as word and code point offsets, and
    ``clean_text`` with those spans removed.

    Each task indexes ``shard_bytes`` of whole documents at a time and searches that index for all
    windows, so documents are never shuffled. The benchmark is broadcast in blocks of about
    ``block_bytes``, and each additional block requires another pass over the documents.

    Null and empty texts have no words, in both inputs. Rows are processed independently, so null
    ids and duplicate rows pass through. A text larger than ``shard_bytes`` gets its own shard.
    Duplicate items count once and a null item id becomes "". An empty benchmark flags nothing.
    """
    with_hits = _search(
        select_id_and_text(docs), benchmark, window_words, shard_bytes, block_bytes
    )
    flattened = with_hits.select("row.*", "hits.*")
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return flattened.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        replace_spans(F.col("text"), F.col("spans")).alias("clean_text"),
    )


def without_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` flags any word, preserving all columns."""
    with_hits = _search(docs, benchmark, window_words, shard_bytes, block_bytes)
    return with_hits.filter(F.size("hits.spans") == 0).select("row.*")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each input ``row`` with its ``hits``, accumulated across all benchmark blocks."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def accumulate_hits(block: pa.Table) -> Column:
        windows = docs.sparkSession.sparkContext.broadcast(
            _build_windows(block, window_words)
        )
        search_udf = make_text_udf(
            lambda texts, prev_hits: _search_shard(texts, prev_hits, windows.value),
            _HITS_TYPE,
            shard_bytes,
        )
        return search_udf("row.text", "hits")

    df = docs.select(
        F.struct("*").alias("row"), F.lit(None).cast(_HITS_TYPE).alias("hits")
    )
    for index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        df = (materialize(df, "hits") if index else df).withColumn(
            "hits", accumulate_hits(block)
        )
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        as_text("item_id").alias("item_id"), as_text("text").alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    n_blocks = ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return (
        items.filter(block_id == index).distinct().toArrow()
        for index in range(n_blocks)
    )


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Tokenize the items and compute the start, length and item index of each sliding window."""
    words = TokenizedTexts(items["text"].combine_chunks(), SEPARATORS)
    lengths = np.minimum(words.counts, window_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return {
        "vocabulary": words.vocabulary,
        "codes": words.codes,
        "starts": concat_ranges(words.bounds[:-1], counts),
        "lengths": np.repeat(lengths, counts),
        "items": get_parent_indices(counts),
        "item_ids": items["item_id"].to_pylist(),
    }


def _search_shard(
    texts: pa.Array, prev_hits: pa.StructArray, windows: dict
) -> pa.StructArray:
    words = TokenizedTexts(texts, SEPARATORS)
    starts, lengths, row_item_pairs = _find_occurrences(words, windows)
    _, prev_spans, prev_item_ids = prev_hits.flatten()

    row_offsets = words.bounds[pc.list_parent_indices(prev_spans).to_numpy()]
    prev_starts, prev_ends, _, _ = prev_spans.flatten().flatten()
    spans = _merge_spans(
        words,
        np.concatenate([starts, row_offsets + prev_starts.to_numpy()]),
        np.concatenate([starts + lengths, row_offsets + prev_ends.to_numpy()]),
    )
    item_ids = [set(ids or ()) for ids in prev_item_ids.to_pylist()]
    for row, item in row_item_pairs:
        item_ids[row].add(windows["item_ids"][item])
    sorted_ids = pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string()))
    return make_struct_array(n_words=words.counts, spans=spans, item_ids=sorted_ids)


def _find_occurrences(
    words: TokenizedTexts, windows: dict
) -> tuple[np.ndarray, np.ndarray, Iterator]:
    """Return the word offset and length of each match, and the distinct (row, item) pairs."""
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT)
    )
    codes = pc.index_in(windows["vocabulary"], value_set=words.vocabulary).fill_null(
        -_FIRST_WORD
    )
    symbols = codes.to_numpy()[windows["codes"]] + _FIRST_WORD
    range_starts, counts = index.search(symbols, windows["starts"], windows["lengths"])

    # Deduplicate windows with the same phrase so that each phrase is located only once.
    matched_windows = np.flatnonzero(counts)
    phrase_keys = (
        range_starts[matched_windows] << 32 | windows["lengths"][matched_windows]
    )
    _, first_indices, phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_windows = matched_windows[first_indices]
    positions = index.locate(
        concat_ranges(range_starts[unique_windows], counts[unique_windows])
    )
    match_phrase_ids = get_parent_indices(counts[unique_windows])
    rows = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    item_phrases, items = _distinct_pairs(phrase_ids, windows["items"][matched_windows])
    item_counts = np.bincount(item_phrases)
    hit_rows, hit_phrases = _distinct_pairs(rows, match_phrase_ids)
    hit_items = items[
        concat_ranges(
            lengths_to_bounds(item_counts)[hit_phrases], item_counts[hit_phrases]
        )
    ]
    pairs = _distinct_pairs(np.repeat(hit_rows, item_counts[hit_phrases]), hit_items)
    return (
        positions - rows,
        windows["lengths"][unique_windows][match_phrase_ids],
        zip(*pairs),
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 1 << 32)


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_span_start = is_run_start(words.owners[starts]) | (
        starts > np.roll(running_max_end, 1)
    )
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    rows = words.owners[starts]
    spans = make_struct_array(
        first_word=starts - words.bounds[rows],
        end_word=ends - words.bounds[rows],
        start=words.utf8.code_points_before(words.starts[starts], rows),
        end=words.utf8.code_points_before(words.ends[ends - 1], rows),
    )
    return make_list_array(np.searchsorted(starts, words.bounds), spans)
