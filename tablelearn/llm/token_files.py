"""Token counts of documents in flat token files without an index.

A token file holds fixed-width token ids and nothing else; an end-of-document id
follows each document.  Tasks read blocks of the files at any offset and search
them for that id in NumPy.  A running total over the blocks of a file then tells each
block how many documents came before it and where the last one ended.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.session import scratch_path

BLOCK_TOKENS = 1 << 20
TASK_BLOCKS = 8


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _search(batches: Iterator[pd.DataFrame], separator: int, width: int, block_tokens: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, tokens, first in zip(batch["path"], batch["tokens"], batch["first"]):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                data = file.read_at(min(block_tokens, tokens - first) * width, first * width)
            ends = first + np.flatnonzero(np.frombuffer(data, f"<u{width}") == separator)
            yield pd.DataFrame({
                "path": [path], "tokens": [tokens], "first": [first], "ends": [ends.astype(np.int64)],
                "found": [len(ends)], "latest": [ends[-1] if len(ends) else -1],
            })


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the ``.bin`` files of a folder: file, ordinal, start, n_tokens and ended.

    Ids are little-endian and ``width`` bytes wide.  ``ordinal`` counts documents in a
    file from 0, ``start`` is the position of the first token, and the separator is not
    counted.  Tokens after the last separator form a document with ended = false.  Two
    separators in a row enclose a document of 0 tokens.  An empty file has no documents; one
    that does not hold whole ids is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
    whole = F.when(F.col("length") % width == 0, F.expr(f"length div {width}")).otherwise(F.raise_error(F.concat(F.lit("not whole token ids: "), "path")).cast("bigint"))
    sized = files.select("path", whole.alias("tokens")).where("tokens > 0")
    blocks = sized.withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(block_tokens).cast("bigint"))))
    tasks = max(1, -(-blocks.count() // TASK_BLOCKS))
    schema = "path string, tokens bigint, first bigint, ends array<bigint>, found bigint, latest bigint"
    separators = scratch_path(spark, "separators")
    blocks.repartition(tasks, "path", "first").mapInPandas(lambda b: _search(b, separator, width, block_tokens), schema).write.parquet(separators)
    searched = spark.read.parquet(separators)

    # two numbers per block are enough to know what came before it, so positions never pass through the task of a whole file
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    before = searched.select(
        "path", "first", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("latest").over(earlier), F.lit(-1)).alias("last")
    )
    scanned = searched.join(before, ["path", "first"])
    open_end = (F.col("first") + block_tokens >= F.col("tokens")) & (F.greatest("last", "latest") < F.col("tokens") - 1)
    closed = scanned.withColumn("ends", F.when(open_end, F.concat("ends", F.array("tokens"))).otherwise(F.col("ends")))
    starts = F.transform(F.concat(F.array("last"), F.col("ends")), lambda x: x + 1)
    spans = closed.select("path", "tokens", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "span")).where("span.end is not null")
    return spans.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("documents") + F.col("i")).alias("ordinal"), F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"), (F.col("span.end") < F.col("tokens")).alias("ended"),
    )
