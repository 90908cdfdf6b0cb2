"""Helpers shared by the corpus operators: staged tables and per-text column
functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import run_folder

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}


ID_BITS = 1 << 26


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared folder and
    read back, so later steps neither repeat its work nor lose it with an
    executor."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(make: Callable[[], Callable[[str | bytes], tuple]], fields: Sequence[tuple[str, str]],
             as_bytes: bool = False) -> Callable[[Column], Column]:
    """A column function that turns every text into a struct of ``fields``
    (name, type). ``make`` runs once per task batch on the executors and
    returns the function applied to each text; a NULL text counts as empty.
    ``as_bytes`` hands over UTF-8 bytes instead of ``str``."""
    names = [name for name, _ in fields]
    kinds = [ARROW_TYPES[kind] for _, kind in fields]
    empty = b"" if as_bytes else ""

    def run(texts: pa.Array) -> pa.Array:
        function = make()
        # One text at a time: a batch can hold ten thousand, some of them very long.
        rows = [function(empty if (t := text.as_py()) is None else t) for text in texts]
        columns = list(zip(*rows, strict=True)) if rows else [[] for _ in kinds]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    apply = F.arrow_udf(run, ", ".join(f"`{name}` {kind}" for name, kind in fields))
    return lambda text: apply(text.cast("binary" if as_bytes else "string"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, made: Column, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of ``df`` followed by the fields of struct ``made``."""
    name = unused_name(df, "made")
    return df.select(*keep, made.alias(name)).select(*keep, f"{name}.*")


def split_by_ids(docs: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose ``key`` may be among ``ids`` (a table
    of one long column), and rows for which it is not. Only the first part
    needs a join with what belongs to ``ids``, so most texts stay in place.

    The ids set bits in a table of fixed size, 8 MB, which every task gets. No
    id is missed; the more there are, the more other rows join them."""
    def bit(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast("long")), F.lit(ID_BITS))

    words = ids.select(bit(F.col(ids.columns[0])).alias("at")).groupBy(F.expr("at DIV 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT)))").alias("bits"))
    found = words.toArrow()
    table = np.zeros(ID_BITS // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def among(places: pa.Array) -> pa.Array:
        where = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[where >> 6] >> (where & 63)) & 1 == 1, pa.bool_())

    may = F.arrow_udf(among, "boolean")(bit(F.col(key)))
    return docs.where(may), docs.where(~may)
