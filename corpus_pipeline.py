"""From raw documents to packed training data, in five stages.

Every stage is a function of (session, documents, folder of tables). What one returns is written as
Parquet and read again as the documents of the next, so a lost executor costs at most one stage, and
each stage works on all that its predecessor kept. All but the last return the columns they were
given. Documents without an id pass the stages that judge by id; null and empty texts are judged like
any other text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.benchmark_overlap import benchmark_overlap
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_copies import near_copies
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_classifier import fit_quality
from tillbook.session import scratch_path, table_path

QUALITY_THRESHOLD = 0.3


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return documents.where(fit_quality(documents, labels).score(F.col("text")) >= QUALITY_THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its runs of five words."""
    copies = near_copies(documents, words=5, percent=80).where("not kept").select(F.col("doc_id").alias("copy"))
    return documents.join(copies.distinct(), documents["doc_id"] == copies["copy"], "left_anti")


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = benchmark_overlap(documents, items).select("text_id").distinct()
    return documents.join(found, F.xxhash64(documents["doc_id"], documents["text"]) == found["text_id"], "left_anti")


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources, up to twice, so that large ones weigh less; every document stays."""
    rows = documents.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return mix_sources(rows, max_repeats=2.0).select("row.*")


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into matrices."""
    return pack_documents(documents)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate tables lie in the shared checkpoint folder."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return STAGES[-1][1](spark, documents, folder)
