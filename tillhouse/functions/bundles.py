"""SQL expressions that losslessly pack and unpack columns to reduce shuffle size.

Shuffles and sorts use 24 bytes per monetary amount, and 8 bytes plus the padded content per
string. Rows that cannot be packed keep their original values in a fallback column.
"""

from typing import NamedTuple

# The highest decimal precision that Spark stores in 8 bytes.
NARROW_MONEY = "DECIMAL(18, 4)"
SEPARATOR = "chr(31)"
NULL_SENTINEL = "chr(30)"


class Bundle(NamedTuple):
    """Two SELECT lists: one packs columns before shuffling and one unpacks them afterwards."""

    packed: str
    unpacked: str


def pack_amounts(name: str, *columns: str) -> Bundle:
    """Downcast monetary columns to a narrower decimal, keeping the originals on overflow."""
    fallback_col = f"whole_{name}"
    casts = {column: f"try_cast({column} AS {NARROW_MONEY})" for column in columns}
    can_pack = " AND ".join(f"{cast} <=> {column}" for column, cast in casts.items())
    downcast_sql = ", ".join(f"{cast} AS {column}" for column, cast in casts.items())
    return Bundle(
        f"{downcast_sql}, if({can_pack}, NULL, struct({', '.join(columns)})) AS {fallback_col}",
        ", ".join(
            f"coalesce({fallback_col}.{column}, {column}) AS {column}"
            for column in columns
        ),
    )


def pack_strings(name: str, *columns: str) -> Bundle:
    """Pack columns into one string unless they contain reserved characters or invalid UTF-8."""
    fallback_col = f"whole_{name}"
    parts_col = f"parts_of_{name}"
    array_sql = f"array({', '.join(f'string({column})' for column in columns)})"
    concat_sql = f"concat_ws(' ', {array_sql})"
    has_reserved = f"contains({concat_sql}, {SEPARATOR}) OR contains({concat_sql}, {NULL_SENTINEL})"
    can_pack = f"is_valid_utf8({concat_sql}) AND NOT ({has_reserved})"
    pack_sql = f"array_join({array_sql}, {SEPARATOR}, {NULL_SENTINEL})"
    split_sql = (
        f"transform(split({name}, {SEPARATOR}), part -> nullif(part, {NULL_SENTINEL}))"
    )
    unpack_sql = ", ".join(
        f"get({parts_col}, {i}) AS {column}" for i, column in enumerate(columns)
    )
    return Bundle(
        f"if({can_pack}, {pack_sql}, NULL) AS {name}, if({can_pack}, NULL, {array_sql}) AS {fallback_col}",
        f"coalesce({fallback_col}, {split_sql}) AS {parts_col}, {unpack_sql}",
    )
