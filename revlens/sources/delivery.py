"""Reading delivered CSV shards whose headers differ.

All shards are one scan.  Their lines are read by position, the first line of each file says what its positions
mean, and a join on the file puts every value under its name.  The first lines are read beforehand from the file
system, so that the texts are parsed only once.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv_io import _READ_OPTIONS, null_tokens, path_exists, typed
from .tables import materialized

log = logging.getLogger(__name__)

MAX_COLUMNS = 64
HEADERS_AT_ONCE = 16       # files whose first lines are read at the same time
HEADER_LINES = 1_000       # lines that a header with line breaks in its names may take
_QUOTED = re.compile(r'(^|,)"(?:[^"]|"")*"(?=,|$)')          # a quoted field from its start to its end


def read_delivery(spark: SparkSession, path: str, schema: T.StructType, shard_col: str = "source_file",
                  headers: Mapping[str, str] | None = None) -> DataFrame:
    """The columns of ``schema`` from all CSV files in ``path/.../<shard_col>=<name>/``, whatever their order.

    ``headers`` maps header texts to column names where they differ; a blank header is the empty text.  A column that
    a shard lacks is null in its rows, and the log names it.  Missing-value tokens and empty fields are null, and so is what
    does not parse as the column's type.  A folder without any shard is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no delivery in {path}")
    names = [f"_c{i}" for i in range(MAX_COLUMNS + 1)]
    texts = ", ".join(f"{n} string" for n in names)
    options = {**_READ_OPTIONS, "header": "false", "mode": "PERMISSIVE"}          # lines are shorter than the widest possible one
    raw = spark.read.options(**options).schema(texts).csv(path)
    lines = raw.select(F.array(*names).alias("_fields"), F.col(shard_col).cast("string").alias(shard_col), F.input_file_name().alias("_file"))

    files = raw.inputFiles()
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        first_lines = list(pool.map(partial(_first_line, spark), files))
    found = [(file, _shard_name(file, shard_col), text) for file, text in zip(files, first_lines) if text]          # empty files have none
    if not found:
        raise FileNotFoundError(f"no shard in {path}")
    first = materialized(spark.createDataFrame(found, "_file string, _shard string, _text string").coalesce(1)
                         .select("_file", "_shard", F.from_csv("_text", texts, options).alias("_h"))
                         .select("_file", "_shard", F.array(*[F.col("_h")[n] for n in names]).alias("_header")), "shard_headers")
    if not first.where(F.col("_header")[MAX_COLUMNS].isNotNull()).isEmpty():
        raise ValueError(f"a shard in {path} has more than {MAX_COLUMNS} columns")
    wanted = [f for f in schema.fields if f.name != shard_col]
    named = F.transform("_header", lambda h: F.coalesce(F.try_element_at(_as_map(headers), F.coalesce(h, F.lit(""))), h))
    places = first.select("_file", "_shard", "_header", *[F.array_position(named, f.name).alias(f"_at_{f.name}") for f in wanted])
    lacking = F.array_compact(F.array(*[F.when(F.col(f"_at_{f.name}") == 0, F.lit(f.name)) for f in wanted]))
    for r in places.select("_shard", lacking.alias("names")).where(F.size("names") > 0).distinct().collect():       # one row a shard at most
        log.info("shard %s lacks %s", r["_shard"], ", ".join(r["names"]))

    values = [F.when(F.col(f"_at_{f.name}") > 0, F.get("_fields", F.col(f"_at_{f.name}").cast("int") - 1)).alias(f.name) for f in wanted]
    rows = lines.join(places, "_file").where(~F.col("_fields").eqNullSafe(F.col("_header")))
    return typed(null_tokens(rows.select(shard_col, *values)), T.StructType([T.StructField(shard_col, T.StringType()), *wanted]))


def _as_map(headers: Mapping[str, str] | None):
    pairs = [F.lit(x) for pair in (headers or {"": ""}).items() for x in pair]
    return F.create_map(*pairs)


def _first_line(spark: SparkSession, file: str) -> str:
    """The text of a CSV file's first record, from whatever file system its address names; blank lines before it are passed over."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream(spark.sparkContext._jsc.hadoopConfiguration(), path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = ""
        for _ in range(HEADER_LINES):
            line = reader.readLine()
            if line is None:
                break
            text = f"{text}\n{line}" if text else line.removeprefix("\ufeff")
            if text and not re.search('(^|,)"', _QUOTED.sub(r"\1", text)):          # a quoted name may go on in the next line
                break
        return text
    finally:
        stream.close()


def _shard_name(file: str, shard_col: str) -> str:
    """The shard that a file's address names; folder names have escapes of their own."""
    return unquote(unquote(re.search(f"/{re.escape(shard_col)}=([^/]*)", file)[1]))
