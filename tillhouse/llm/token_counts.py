"""Count tokens per document field or section by tokenizing the whole document.

Encoding each section separately would miscount, because tokens can span section boundaries.
"""

from collections.abc import Callable, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    make_list_array,
    get_parent_indices,
    concat_ranges,
    is_run_start,
    make_struct_array,
)
from tillhouse.llm.batches import as_text, make_text_udf
from tillhouse.llm.encoding import Encoder, broadcast_encoder

# Takes the token index and overlap length in characters of each overlapping (token, section) pair,
# sorted by token and section. Returns the fraction of the token attributed to the section.
AttributionRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SENTENCE_PATTERN = r"(?!\z)(?:[^.!?\n]++|[.!?]++(?!\s))*+[.!?]*+\s*+"
_TOKEN_COUNTS_SCHEMA = """struct<doc_tokens: long, sections: array<
    struct<start: long, end: long, tokens: double, crossing_tokens: long>>>"""


def to_first_section(tokens: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Attribute each token to the section containing its first character."""
    return is_run_start(tokens).astype(float)


def to_largest_overlap(tokens: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Attribute each token to the section it overlaps most. Ties go to the earliest section."""
    weights = np.zeros(len(tokens))
    weights[np.lexsort((-overlaps, tokens))[is_run_start(tokens)]] = 1
    return weights


def in_proportion(tokens: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Split each token across sections in proportion to character overlap."""
    return overlaps / np.bincount(tokens, overlaps)[tokens]


def build_field_sections(
    fields: Mapping[str, Column | str], separator: str = "\n"
) -> Column:
    """Build one document section per field. Each separator belongs to the preceding field."""
    separators = chain([separator] * (len(fields) - 1), [""])
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("name"),
                F.concat(as_text(text), F.lit(sep)).alias("text"),
            )
            for (name, text), sep in zip(fields.items(), separators)
        )
    )


def split_sentence_sections(text: Column | str) -> Column:
    """Split text after the whitespace that ends a ``sentence`` or a line (a ``fragment``)."""

    def build_section(segment: Column) -> Column:
        name = F.when(segment.rlike(r"[.!?]\s*+\z"), "sentence").otherwise("fragment")
        return F.struct(name.alias("name"), segment.alias("text"))

    return F.transform(
        F.regexp_extract_all(as_text(text), F.lit(_SENTENCE_PATTERN), 0), build_section
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    *,
    rule: AttributionRule = to_largest_overlap,
    tokenizer: str | None = None,
    literal_specials: bool = False,
) -> DataFrame:
    """Encode each document once and attribute its tokens to sections by character span.

    ``sections`` is an array of (name, text) structs whose texts concatenate to the document; see
    ``build_field_sections`` and ``split_sentence_sections``. Returns one row per section with
    ``doc_id``, ``section_no``, ``name``, ``start`` and ``end`` (in code points), ``tokens``
    (attributed by ``rule``), ``crossing_tokens`` (shared with an adjacent section), and
    ``doc_tokens`` (the sum of ``tokens`` over the document's sections).

    A document without sections yields one row with a null name and zero tokens. Null or empty
    sections have zero tokens. Each row is processed whole and independently, without a shuffle, so
    null ids and duplicate rows are preserved. Empty input yields an empty result.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer, literal_specials)
    count_udf = make_text_udf(
        lambda texts, lengths: _attribute_tokens(texts, lengths, get_encoder(), rule),
        _TOKEN_COUNTS_SCHEMA,
    )

    input_df = docs.select(F.col("doc_id").cast("long"), sections.alias("parts"))
    default_sections = F.array(
        F.struct(F.lit(None).cast("string").alias("name"), F.lit("").alias("text"))
    )
    filled_df = input_df.withColumn(
        "parts", F.when(F.size("parts") > 0, input_df.parts).otherwise(default_sections)
    )
    section_lengths = F.transform("parts", lambda part: F.length(as_text(part.text)))
    counts_df = filled_df.select(
        "doc_id",
        F.col("parts.name").alias("names"),
        count_udf(F.array_join("parts.text", ""), section_lengths).alias("counts"),
    )
    return counts_df.select(
        "*", F.posexplode_outer("counts.sections").alias("section_no", "section")
    ).select(
        "doc_id",
        "section_no",
        F.get("names", "section_no").alias("name"),
        "section.*",
        "counts.doc_tokens",
    )


def _attribute_tokens(
    texts: pa.Array,
    section_lengths: pa.ListArray,
    encoder: Encoder,
    rule: AttributionRule,
) -> pa.Array:
    """Interval-join token and section spans, using offsets into the concatenated batch."""
    section_counts = pc.list_value_length(section_lengths).to_numpy()
    section_bounds = lengths_to_bounds(section_counts)
    char_bounds = lengths_to_bounds(section_lengths.flatten().to_numpy())
    text_starts = char_bounds[section_bounds]

    encoded, starts, ends = encoder.encode_with_offsets(texts)
    doc_tokens = np.diff(encoded.bounds)
    doc_starts = np.repeat(text_starts[:-1], doc_tokens)
    doc_ends = np.repeat(text_starts[1:], doc_tokens)
    # Expand zero-width tokens to cover the nearest character.
    starts = np.minimum(starts + doc_starts, doc_ends - 1)
    ends = np.maximum(ends + doc_starts, starts + 1)

    first_sections = np.searchsorted(char_bounds, starts, "right") - 1
    crosses_boundary = ends > char_bounds[first_sections + 1]
    starts = starts[crosses_boundary]
    ends = ends[crosses_boundary]
    sections_per_token = (
        np.searchsorted(char_bounds, ends) - first_sections[crosses_boundary]
    )
    token_idx, section_idx = get_parent_indices(sections_per_token), concat_ranges(
        first_sections[crosses_boundary], sections_per_token
    )
    overlaps = np.minimum(ends[token_idx], char_bounds[section_idx + 1]) - np.maximum(
        starts[token_idx], char_bounds[section_idx]
    )
    token_idx, section_idx, overlaps = (
        array[overlaps > 0] for array in (token_idx, section_idx, overlaps)
    )

    num_sections = len(char_bounds) - 1
    contained_counts = np.bincount(
        first_sections[~crosses_boundary], minlength=num_sections
    )
    section_doc_starts = np.repeat(text_starts[:-1], section_counts)
    sections = make_struct_array(
        start=char_bounds[:-1] - section_doc_starts,
        end=char_bounds[1:] - section_doc_starts,
        tokens=contained_counts
        + np.bincount(section_idx, rule(token_idx, overlaps), num_sections),
        crossing_tokens=np.bincount(section_idx, minlength=num_sections),
    )
    return make_struct_array(
        doc_tokens=doc_tokens, sections=make_list_array(section_bounds, sections)
    )
