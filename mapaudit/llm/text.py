"""Helpers shared by the corpus operators: words of UTF-8 text and text columns.

The operators work on the UTF-8 bytes of a text. All separators are ASCII, so
cutting there never splits a character, and `bytes` methods do the work in C.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WHITESPACE = b"\t\n\v\f\r "
_UPPER = bytes(range(ord("A"), ord("Z") + 1))

#: Lower-cases A-Z and leaves all other bytes, those of other alphabets included.
LOWER_ASCII = bytes.maketrans(_UPPER, _UPPER.lower())


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a column, one at a time; null gives an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def struct_array(rows: list[tuple], struct: pa.StructType) -> pa.StructArray:
    """A struct column from one tuple per row."""
    columns = list(zip(*rows)) or [()] * struct.num_fields
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, struct)],
        fields=list(struct))


def per_worker(build: Callable):
    """Call `build` once per Python worker, when its result is first needed."""
    made = []

    def get():
        if not made:
            made.append(build())
        return made[0]
    return get


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
