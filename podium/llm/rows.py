"""Helpers shared by the text operators: Arrow batches in, Arrow batches out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from podium.session import new_work_dir


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py() or b""


def ascii_words(text: bytes) -> list[bytes]:
    """Words of a text with A-Z in lower case; words end at ASCII white space only."""
    return text.lower().split()


def append_columns(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], Iterable[list]]
) -> DataFrame:
    """All rows and columns of ``df`` with new columns computed per Arrow batch.

    ``compute`` returns one list or Arrow array per field. A column of ``df`` whose
    name equals a new one, ignoring case, is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    positions = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(StructType(fields))
        for batch in batches:
            if not batch.num_rows:
                continue
            values = compute(batch)
            arrays = [batch.column(i) for i in positions]
            arrays += [v if isinstance(v, pa.Array) else pa.array(v, kind.type) for v, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in kept] + [f.name for f in fields])

    return df.mapInArrow(extend, StructType(kept + fields))


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, never the work that made it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_batches(rows: Iterable[dict], schema: StructType, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to ``size`` rows."""
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(some, schema=to_arrow_schema(schema))
