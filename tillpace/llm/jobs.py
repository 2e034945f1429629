"""Jobs over a folder of text tables, each a function of (spark, root)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpace.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    main_text,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    vector_codes,
    whitening,
)
from tillpace.llm.storage import stored
from tillpace.session import ship_package

# Rows of two numbers that a join may send to every executor; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder; also makes this package importable in tasks."""
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int):
    """True for the documents kept out of training: one in ``parts``, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_sequences(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark items, with the place and extent of each overlap."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from a network trained on two thirds of the labels."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(~held_out(3))
    net = quality.fit_quality(docs, labels)
    return docs.select("doc_id", held_out(3).alias("held_out"), quality.quality_score(net, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and the near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them, beside that of plain word counts."""
    docs = table(spark, root, "documents")
    model = language_model.fit(docs.where(~held_out(5)))
    return docs.select("doc_id", held_out(5).alias("held_out"), language_model.text_scores(model, "text").alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    found = sharding.assign_shards(table(spark, root, "documents"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices that documents contain."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 largest components of all embeddings, each component scaled to variance one."""
    vectors, law = whitening.fit(table(spark, root, "embeddings"), "embedding", 32)
    error = whitening.identity_error(law, vectors, "embedding")
    explained = F.array(*map(F.lit, law.explained.tolist())).cast("array<double>")
    rows = vectors.select("vec_id", whitening.whiten(law, "embedding").alias("w")).select(
        "vec_id", F.posexplode("w.whitened").alias("at", "whitened"), F.col("w.deviation").cast("long").alias("deviation")
    )
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(law.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, root, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    filters = language_id.fit(docs.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), language_id.language(filters, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codebook numbers, with what that loses, also summed over equal labels."""
    vectors, books = vector_codes.fit(table(spark, root, "embeddings"), "embedding", "vec_id")
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(vectors.select("vec_id", "label", vector_codes.encode(books, "embedding").alias("c")).select("vec_id", "label", "c.*"), "codes")
    losses = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "losses")
    if losses.count() <= MOST_BROADCAST:
        losses = F.broadcast(losses)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
