"""Structured Streaming jobs that keep review-derived tables current as shards arrive.

Review shards land as files in a folder.  Each job reads that folder as a
stream, keeps its progress (and any aggregate state) in a checkpoint folder,
and writes with an idempotent sink, so a job stopped at any point and started
again with the same checkpoint neither loses nor double counts a line.  None
of them uses a watermark: late rows count in their own year or product, and
no row is dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import presets as P
from ..functions.columns import submission_year
from ..operators.prepare import LEAN_COLUMNS, first_listing, lean_derivations
from ..operators.recommend import PRODUCT_GROUP
from ..operators.text import WordLists, clean_reviews, select_vocabulary
from ..sources.csv_io import path_exists

REVIEW_STREAM_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()), T.StructField("author_id", T.StringType()),
    T.StructField("rating", T.IntegerType()), T.StructField("is_recommended", T.DoubleType()),
    T.StructField("helpfulness", T.DoubleType()), T.StructField("total_feedback_count", T.LongType()),
    T.StructField("total_neg_feedback_count", T.LongType()),
    T.StructField("total_pos_feedback_count", T.LongType()), T.StructField("submission_time", T.StringType()),
    T.StructField("review_text", T.StringType()), T.StructField("review_title", T.StringType()),
    T.StructField("skin_tone", T.StringType()), T.StructField("eye_color", T.StringType()),
    T.StructField("skin_type", T.StringType()), T.StructField("hair_color", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType()),
    T.StructField("brand_name", T.StringType()), T.StructField("price_usd", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])


def review_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                  schema: T.StructType = REVIEW_STREAM_SCHEMA, batch_bytes: int = 1 << 30) -> DataFrame:
    """Review lines from Parquet files arriving in ``landing_dir``.

    A micro-batch takes waiting files of up to ``batch_bytes`` together (or ``files_per_batch`` of them, if given).  Every
    micro-batch has a fixed cost, since it opens every partition of the state, so their number must follow the amount of data, not
    the number of shards it came in, and a long backlog is worked off in few of them.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def lean_stream(stream: DataFrame, products: DataFrame) -> DataFrame:
    """Each streamed line with its product's first listing attached (stream-static left join)."""
    firsts = first_listing(products).drop("file_row")
    joined = stream.select(*LEAN_COLUMNS[:19]).join(firsts, on="product_id", how="left")
    return lean_derivations(joined).select(*LEAN_COLUMNS)


def start_incremental_load(stream: DataFrame, products: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append every arriving line, enriched as in the interactive table, to a Parquet table.

    The file sink commits each micro-batch exactly once through its metadata
    log, so a restart resumes after the last committed batch.
    """
    writer = (lean_stream(stream, products).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, available_now)


SNAPSHOT_EVERY = 20        # micro-batches whose changes are folded into a snapshot together


def _append_batch_sink(path: str, keys: Sequence[str] = ()):
    """Each micro-batch goes to its own folder ``changes/batch_id=N``.

    A batch replayed after a restart carries the same rows: if its folder
    was committed it is left as is; an uncommitted attempt of this job's own
    batch folder is replaced.  With ``keys``, every SNAPSHOT_EVERY batches the latest row of each key goes to a snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/changes/batch_id={batch_id}"
        if not path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            batch.write.mode("overwrite").parquet(target)
        if keys and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            write_snapshot(batch.sparkSession, path, keys)
    return write


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """Numbers N of the subfolders name=N that were written to the end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(n.split("=")[1]) for n in names if "=" in n and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key: the newest snapshot with the changes since then, however many there were before."""
    changes = _complete(spark, f"{path}/changes")
    snapshot = max((n for n in _complete(spark, f"{path}/snapshots")), default=-1)
    tail = [f"{path}/changes/batch_id={n}" for n in changes if n > snapshot]
    parts = [spark.read.option("basePath", f"{path}/changes").parquet(*tail)] if tail else []
    if snapshot >= 0:
        parts.append(spark.read.parquet(f"{path}/snapshots/upto={snapshot}").withColumn("batch_id", F.lit(snapshot)))
    if not parts:
        raise FileNotFoundError(f"no micro-batch has been written to {path}")
    return latest_per_key(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), keys)


def write_snapshot(spark: SparkSession, path: str, keys: Sequence[str]) -> str:
    """Fold all changes so far into a table of the current rows, and return its folder.

    Changes and older snapshots stay, so a reader or a stop in between loses nothing; a snapshot counts once it is complete.
    """
    last = max(_complete(spark, f"{path}/changes"))
    target = f"{path}/snapshots/upto={last}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        current_rows(spark, path, keys).write.mode("overwrite").parquet(target)
    return target


def product_metric_state(stream: DataFrame, products: DataFrame) -> DataFrame:
    """Running sums per product group (null keys left out): the state behind the metrics."""
    lean = lean_stream(stream, products)
    nonnull = F.lit(True)
    for k in PRODUCT_GROUP:
        nonnull = nonnull & F.col(k).isNotNull()
    return lean.where(nonnull).groupBy(*PRODUCT_GROUP).agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("review_count"),
        F.max("loves_count").alias("loves_count"), F.sum("is_recommended").alias("rec_sum"),
        F.count(F.lit(1)).alias("n_rows"))


def start_product_metrics(stream: DataFrame, products: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per-product review metrics current.

    The running sums live in the checkpointed state; each micro-batch appends
    only the groups it changed (update mode), so the work per batch follows
    the batch, not the number of products.  Now and then the changes are folded into a table of all current rows.
    """
    writer = (product_metric_state(stream, products).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_append_batch_sink(table_path, PRODUCT_GROUP)))
    return _run(writer, available_now)


def latest_per_key(df: DataFrame, keys, order: str = "batch_id") -> DataFrame:
    """The row with the highest ``order`` value per key (the latest state of each group)."""
    rest = [c for c in df.columns if c not in keys and c != order]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_s"))
    return latest.select(*keys, *[F.col("_s")[c].alias(c) for c in rest])


def read_product_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """The current product metrics from the table kept by :func:`start_product_metrics`."""
    s = current_rows(spark, table_path, PRODUCT_GROUP)
    return s.select(*PRODUCT_GROUP, (F.col("rating_sum") / F.col("review_count")).alias("avg_rating"),
                    "review_count", "loves_count", (F.col("rec_sum") / F.col("n_rows")).alias("rec_rate"),
                    "n_rows")


def start_yearly_trend(stream: DataFrame, table_path: str, checkpoint: str, after_year: int = 2000,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the per-year rating count and sum current; late rows count in their own year."""
    year = submission_year("submission_time")
    agg = (stream.select(year.alias("submission_year"), "rating")
           .where(F.col("submission_year") > after_year)
           .groupBy("submission_year").agg(F.count("rating").alias("review_count"),
                                           F.sum("rating").alias("rating_sum")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_batch_sink(table_path)))
    return _run(writer, available_now)


def read_yearly_trend(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-year count and mean (years whose ratings are all null left out)."""
    t = current_rows(spark, table_path, ["submission_year"]).where(F.col("review_count") > 0)
    return t.select("submission_year", "review_count", (F.col("rating_sum") / F.col("review_count")).alias("avg_rating"))


def start_vocabulary(stream: DataFrame, words: WordLists, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the document frequency and the total count of every term current.

    A line with a text is one document, however often it is delivered.  The row with a null term counts the documents.
    All terms are kept, so that the vocabulary's limits apply to the totals at the time of reading.
    """
    docs = clean_reviews(stream.select("review_text"), words).select("tokens")

    def counted(terms, n_docs: int, n_total: int):
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(n_docs).alias("in_docs"), F.lit(n_total).alias("in_all")))

    document = F.array(F.lit(None).cast("string"))
    terms = docs.select(F.inline(F.concat(counted(F.col("tokens"), 0, 1), counted(F.array_distinct("tokens"), 1, 0),
                                          counted(document, 1, 0))))
    counts = terms.groupBy("term").agg(F.sum("in_docs").alias("doc_freq"), F.sum("in_all").alias("total_count"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_batch_sink(table_path, ["term"])))
    return _run(writer, available_now)


def read_vocabulary(spark: SparkSession, table_path: str, max_features: int = 3000, min_df: int = 5, max_df: float = 0.9) -> DataFrame:
    """The vocabulary of all reviews so far from the table kept by :func:`start_vocabulary`."""
    counts = current_rows(spark, table_path, ["term"])
    n_docs = counts.where(F.col("term").isNull()).agg(F.coalesce(F.max("doc_freq"), F.lit(0)))
    return select_vocabulary(counts.where(F.col("term").isNotNull()), n_docs, max_features, min_df, max_df)


def review_key(columns=P.REVIEW_COLUMNS):
    """A 256-bit fingerprint of a review's content (shard name and index excluded)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def start_review_dedup(stream: DataFrame, first_copies_path: str, counts_path: str, checkpoint: str,
                       available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Pass each distinct review on once, and keep the number of copies delivered.

    One query drops repeats against its state of seen fingerprints and appends
    first copies to a table; the other appends how many copies of each
    fingerprint came in each micro-batch, which needs no state.
    Both are checkpointed, so copies arriving in other shards or after a
    restart are recognised.
    """
    keyed = stream.select(*P.REVIEW_COLUMNS).withColumn("review_key", review_key())
    firsts = (keyed.dropDuplicates(["review_key"]).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/first_copies").option("path", first_copies_path))
    write = _append_batch_sink(counts_path)

    def count_copies(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("review_key").agg(F.count(F.lit(1)).alias("n_copies")), batch_id)

    counts = (keyed.select("review_key").writeStream.option("checkpointLocation", f"{checkpoint}/counts")
              .foreachBatch(count_copies))
    return _run(firsts, available_now), _run(counts, available_now)


def read_review_dedup(spark: SparkSession, first_copies_path: str, counts_path: str) -> DataFrame:
    """First copies with their copy counts (those of all micro-batches added up)."""
    firsts = spark.read.parquet(first_copies_path)
    counts = spark.read.parquet(f"{counts_path}/changes").groupBy("review_key").agg(F.sum("n_copies").alias("n_copies"))
    return firsts.join(counts, "review_key").drop("review_key")
