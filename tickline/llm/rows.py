"""Run a Python function over one text column, a bounded piece at a time, and tell rows apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from tickline.session import ship_package, work_dir

#: Rows whose texts are turned into Python strings at once.
ROWS_AT_ONCE = 256
#: Bytes of text from which on fewer rows are taken at once; a longer text comes alone.
BYTES_AT_ONCE = 4 << 20
#: The column that ``numbered`` adds.
ROW_ID = "_row_id"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a column ``ROW_ID`` that differs in every row, also where keys are null or repeated.

    The rows are written once, so every later read sees the same numbers.
    """
    path = work_dir(df.sparkSession, "numbered")
    df.withColumn(ROW_ID, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def slices(texts: pa.Array, at_once: int) -> Iterator[tuple[int, int]]:
    """Start and length of stretches of at most ``at_once`` texts and ``BYTES_AT_ONCE`` bytes, or of one text."""
    read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        within = np.searchsorted(read, BYTES_AT_ONCE + (read[start - 1] if start else 0), side="right")
        end = min(start + at_once, max(int(within), start + 1))
        yield start, end - start
        start = end


def map_texts(
    df: DataFrame,
    text: str,
    build: Callable[[], Callable[[list[str]], list[tuple]]],
    fields: str,
    keep: tuple[str, ...] = (),
    at_once: int = ROWS_AT_ONCE,
) -> DataFrame:
    """The ``keep`` columns of every row, and ``fields`` computed from its text.

    ``build`` runs once in each task and returns a function from a list of at
    most ``at_once`` texts, fewer if they are long, to one tuple for each. Null
    texts are passed as empty. Kept columns never pass through Python objects,
    so large ids stay exact; other columns of ``df`` are not read.
    """
    ship_package(df.sparkSession)
    added = _parse_datatype_string(fields)
    schema = StructType([df.schema[c] for c in keep] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for start, length in slices(batch.column(len(keep)), at_once):
                part = batch.slice(start, length)
                rows = compute([t or "" for t in part.column(len(keep)).to_pylist()])
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *made], names)

    return df.select(*(df[c] for c in keep), df[text].alias("_text")).mapInArrow(run, schema)


def keep_texts(df: DataFrame, text: str, build: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """The rows of ``df`` whose text is accepted by the function that ``build`` returns, with all their columns.

    Only texts pass through Python. Null texts are judged as empty.
    """
    ship_package(df.sparkSession)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        accept = build()
        for texts in batches:
            parts = (texts.slice(start, length) for start, length in slices(texts, ROWS_AT_ONCE))
            yield pa.array([accepted for part in parts for accepted in accept([t or "" for t in part.to_pylist()])], pa.bool_())

    return df.filter(F.arrow_udf(judge, "boolean")(df[text]))
