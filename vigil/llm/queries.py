"""The operators applied to whole tables of a folder: each query takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.chat_format import format_chats, read_chats, run_of, state_after
from vigil.llm.dataset_manifest import build_manifest, climbed, digest_text, field_digest
from vigil.llm.fill_in_middle import draws, fill_in_middle, restored
from vigil.llm.fingerprints import fingerprint_robustness
from vigil.llm.language import fit_languages, predicted_language
from vigil.llm.license_lookup import find_licenses
from vigil.llm.nearest_vectors import nearest_vectors
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.secret_scan import secret_spans
from vigil.llm.sequence_packing import pack_documents
from vigil.llm.similar_documents import similar_documents
from vigil.llm.storage import shared_folder
from vigil.llm.subwords import decoded, encoded
from vigil.llm.warc import archive_pages, read_records
from vigil.operators.joins import broadcast_if_small


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those removed as repeated passages of 50 words, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_single_spaced(F.col("text")), 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of 3-word shingles and its group under a similarity of 0.9."""
    return similar_documents(_table(spark, folder, "documents"), n=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens and its place in a training sequence of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), size=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language; a quarter of the documents, by a checksum of doc_id, are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    filters = spark.sparkContext.broadcast(fit_languages(docs.where("not held_out")))
    found = docs.select("doc_id", "held_out", predicted_language(filters, "text").alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each basic kind it holds, a digest of their places, and all places."""
    basic = ["assign", "access", "hex"]
    found = _table(spark, folder, "documents").select("doc_id", secret_spans("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("found", lambda x: x["kind"].isin(kinds))

    return found.select(
        "doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in basic],
        F.sha2(listed(of(basic)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its subword ids with one merge in ten skipped, and a digest of the text decoded from them."""
    ids = _table(spark, folder, "documents").select("doc_id", encoded("text", F.col("doc_id").cast("long")).alias("ids"))
    return ids.select("doc_id", "ids", F.sha2(decoded("ids"), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product in steps of 1/64, of every embedding whose id is divisible by 20."""
    def step(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 64))

    vectors = _table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", step).alias("embedding"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence that its text is, and those that its lines name."""
    return find_licenses(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record as read back from normalised web archives."""
    archives = archive_pages(spark, _table(spark, folder, "pages").select("page_id", "url", "html"), shared_folder(spark))
    return read_records(archives).drop("html")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited one, and how alike they and the next document's are."""
    found = fingerprint_robustness(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.hex("fingerprint").alias("fingerprint"),
                        F.hex("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def filled_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its form for learning to fill gaps, and digests of that and of the text restored from it."""
    cut = _table(spark, folder, "documents").select("doc_id", fill_in_middle("text", draws("doc_id")).alias("f"))
    return cut.select("doc_id", "f.n", "f.form", "f.prefix_chars", "f.middle_chars", F.sha2("f.output", 256).alias("output_sha256"),
                      F.sha2(restored("f.output", "f.form"), 256).alias("restored_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its learned text, both read back from the formatted text.

    A digest takes its whole text in one go, so the runs of a long conversation meet in
    one row here. Most conversations are a single run, whose texts are shuffled once.
    """
    def said(turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")

    def runs(turns: DataFrame) -> DataFrame:
        return read_chats(format_chats(turns)).select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.col("chars").alias("formatted_chars"), F.struct(
            "run", "after", said(F.col("turns")).alias("said"), F.array_join("learned", "").alias("learned")).alias("r"))

    long = broadcast_if_small(turns.where(~run_of("turn").eqNullSafe(0)).select("conv_id").distinct())
    short = runs(turns.join(long, "conv_id", "left_anti")).withColumn("r", F.array("r"))
    joined = runs(turns.join(long, "conv_id", "left_semi")).groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"), F.sort_array(F.collect_list("r")).alias("r"))
    learned = F.array_join("r.learned", "")
    return short.unionByName(joined).select(
        "conv_id", "n_turns", F.sha2(F.array_join("r.said", ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars", state_after(F.col("r.after")).alias("end_state"))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Per document: its proof in a manifest of all documents by language, and whether the document as ``seen`` still fits.

    ``docs`` has the columns of the documents table, and ``seen`` with the number of characters that a reader was given.
    """
    folder = shared_folder(docs.sparkSession)

    def digest(n_chars: str) -> Column:
        return field_digest("doc_id", "source", "lang", n_chars, "text")

    # Most documents are as they were; those are hashed once.
    same = F.col("seen").eqNullSafe(F.col("n_chars"))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), digest("n_chars").alias("digest"),
                       F.when(~same, digest("seen")).alias("other"))
    manifest = build_manifest(rows.select("id", "group", "digest", F.coalesce("other", "digest").alias("seen")), folder)
    return climbed(manifest, folder).select(
        F.col("id").alias("doc_id"), digest_text("leaf").alias("leaf"), digest_text("subroot").alias("subroot"),
        digest_text(F.lit(manifest.root)).alias("root"), F.sha2(digest_text("proof"), 256).alias("proof_sha256"),
        digest_text("folded").alias("folded_root"), "verified")
