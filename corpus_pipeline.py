"""Clean a document corpus and pack it into training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written and read again before the next stage. All but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.language import UNKNOWN, fit_languages, predicted_language
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.secret_scan import masked, secret_spans
from vigil.llm.sequence_packing import pack_documents
from vigil.llm.similar_documents import similar_documents
from vigil.llm.storage import bound_batches, shared_folder, stored
from vigil.operators.joins import broadcast_if_small


# Held-out documents of the learned languages score 0.7 or more, texts in other languages below 0.45.
LEAST_SCORE = 0.5


def _unused(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return "_" + "_".join(docs.columns)


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with these columns, and the number of characters counted anew."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages of the corpus; fill in a missing ``lang``.

    Languages are learned from the documents that have one; without any, nothing
    is dropped. Null, empty and letterless texts go, and so do those with too few n-grams of every language.
    """
    bound_batches(spark)
    filters = fit_languages(docs)
    if not filters.languages:
        return docs
    name = _unused(docs)
    found = docs.withColumn(name, predicted_language(spark.sparkContext.broadcast(filters), "text"))
    return found.where((F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= LEAST_SCORE)).withColumn(
        "lang", F.coalesce("lang", f"{name}.lang")).select(*docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """Drop repeated rows of one id and text; rows without an id count as having the same one."""
    again = broadcast_if_small(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again")))
    same, digest = F.col("doc_id").eqNullSafe(F.col("_again")), _unused(docs)
    repeated = docs.join(again, same, "left_semi").withColumn(digest, F.sha2("text", 256)).dropDuplicates(["doc_id", digest])
    return docs.join(again, same, "left_anti").unionByName(repeated.drop(digest))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by a similarity of 0.8 in 5-word shingles."""
    bound_batches(spark)
    docs = _one_row_each(docs)
    groups = stored(similar_documents(docs, n=5, percent=80), shared_folder(spark), "groups")
    return docs.join(broadcast_if_small(groups.where("doc_id != component_id").select("doc_id")), "doc_id", "left_anti").select(
        *docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id holds too."""
    bound_batches(spark)
    return _with_text(remove_repeated_passages(docs), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a placeholder."""
    bound_batches(spark)
    return _with_text(docs.withColumn("text", masked(secret_spans("text", with_text=True))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    bound_batches(spark)
    return pack_documents(docs, size=2048)


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), shared_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage_{number}")
    return docs
