"""Helpers for text spans: structs of ``start`` and exclusive ``end`` offsets in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARACTERS = 512


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, in time linear in the size of the text and spans.

    ``substr`` counts code points from the start of the string, which is quadratic for a long text
    with many spans. Instead, the text is split into blocks once and each span reads only its own.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            F.floor(offset / BLOCK_CHARACTERS).cast("int")
            for offset in (span.start, span.end)
        )
        span_blocks = F.transform(
            F.sequence(first_block, last_block), lambda index: F.get(blocks, index)
        )
        start = span.start % BLOCK_CHARACTERS + 1
        length = span.end - span.start
        return F.substr(
            F.array_join(span_blocks, ""), start.cast("int"), length.cast("int")
        )

    # Wrap the blocks in a single-element array so they are computed once per text, not per span.
    wrapped_blocks = F.array(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), 0)
    )
    return F.transform(
        wrapped_blocks,
        lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
    )[0]


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span with ``replacement``, merging overlaps. Spans must be non-empty.

    With starts and ends sorted independently, no span covers the gap from end n to start n + 1.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans.end), F.lit(0).cast("long")),
        F.array_append(F.sort_array(spans.start), F.length(text).cast("long")),
    ).cast("array<struct<start: long, end: long>>")
    gap_texts = extract_span_texts(
        text, F.filter(gaps, lambda gap: gap.start <= gap.end)
    )
    return F.when(F.size(spans) > 0, F.array_join(gap_texts, replacement)).otherwise(
        text
    )
