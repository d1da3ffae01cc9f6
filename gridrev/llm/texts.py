"""Running a Python function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per Arrow batch: some texts run to megabytes, so batches stay short.
BATCH_ROWS = 512


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches short enough for long texts in the current session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def keyed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the text alone, NULL texts as empty ones."""
    return docs.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias(text))


def map_texts(
    docs: DataFrame,
    function: Callable[[Iterator[list[str]]], Iterator[dict[str, list | pa.Array]]],
    columns: dict[str, str],
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One output row per document: its key and the columns that ``function`` gives.

    ``function`` turns an iterator of text lists into an iterator of column
    lists of the same length, so it can prepare a model once per task.
    ``columns`` maps column names to Spark types.
    """
    bound_batches(docs.sparkSession)
    source = keyed_texts(docs, key, text)
    kind = dict(source.dtypes)[key]
    schema = ", ".join(f"`{name}` {spark_type}" for name, spark_type in {key: kind, **columns}.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[pa.Array] = []

        def texts() -> Iterator[list[str]]:
            for batch in batches:
                keys.append(batch.column(0))
                yield batch.column(1).to_pylist()

        for out in function(texts()):
            yield pa.RecordBatch.from_arrays(
                [keys.pop(0), *(arrow_array(out[name], columns[name]) for name in columns)],
                [key, *columns],
            )

    return source.mapInArrow(run, schema)


def arrow_array(values: pa.Array | list, spark_type: str) -> pa.Array:
    """Values of a column as Arrow holds them."""
    return values if isinstance(values, pa.Array) else pa.array(values, ARROW_TYPES[spark_type])


ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<struct<level:int,passage:string>>": pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.string())])),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    ),
}


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The bytes of one small file, such as a vocabulary, from a local path or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    row = spark.read.format("binaryFile").load(path).select("content").first()
    return bytes(row[0])
