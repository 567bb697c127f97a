"""Turn raw documents into batches for training, in five stages.

Each stage takes the documents that its predecessor kept.  ``run`` writes
every stage's result as Parquet and reads it again for the next one, so a lost
executor or a restarted job repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import benchmark_leaks, languages, length_buckets, near_duplicates, secrets
from reelhouse.session import work_area


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a word of any language; all stay if no document has a language label."""
    model = languages.train(docs, "text", "lang")
    if not model.langs:
        return docs
    label = "language"
    while label in docs.columns:
        label += "_"
    named = languages.predict(docs, model, out_col=label)
    return named.where(F.col(f"{label}.lang_pred") != languages.UNKNOWN).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents only the one with the least id stays; rows with a null id stay."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    row = "row"
    while row in docs.columns:
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())  # ids can be null or repeated
    leaked = benchmark_leaks.find_leaks(numbered, benchmark, id_col=row).select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(leaked, row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays, and ``n_chars`` follows its text."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch of every piece of every document."""
    return length_buckets.pack(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("batches", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``data_dir``; the result says where each piece is packed."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = work_area(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
