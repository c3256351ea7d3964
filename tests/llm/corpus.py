"""Helpers for building small synthetic test corpora."""

import os
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.sources.tables import create_literal_df

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key salt digest keep_id kept group size shard slot hits spans score result start "
    "length piece pool parts counts secrets leader draw serial keys turns record position"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu ha hi ta to yo ra ri".split(),
    "bb": "sch ber ung keit ge ver lich pf tz ein der st ö ü ß".split(),
    "cc": "eau oux ille é è que oi ment ais eur on ç ien ette".split(),
}


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_literal_df(spark, rows, schema).withColumns(extra_columns).repartition(3)
    )


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."])
        for word in words(rng, num_words, language)
    )


def apply_random_edits(rng: Random, original_words: list[str], num_edits: int) -> str:
    edited_words = list(original_words)
    for position in rng.sample(range(len(edited_words)), num_edits):
        edited_words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(edited_words)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
