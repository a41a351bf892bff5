"""The training-data operators over whole stored tables.

Each query takes `(spark, source)`, where `source` is a folder of tables stored
as `<name>.parquet`, and returns one row per document or page.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import archives, bytepairs, decontamination, extraction, languages, lines, mixing, repeats, secrets, similarity, whitening
from airq.llm.lineage import cut
from airq.llm.wordhash import small_batches
from airq.sources.storage import checkpoint_root


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    plan = mixing.mix_plan(_table(spark, source, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages in each document: words hit and the items they come from."""
    found = decontamination.contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate class of each document, its size, and the document's links."""
    return similarity.near_duplicates(_table(spark, source, "documents"), ["doc_id"])


def boilerplate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Each document without the lines that spread over many sites."""
    return lines.without_spread_lines(_table(spark, source, "documents")).select("doc_id", "removed_lines", "text")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document from its text, declared language and source."""
    found = languages.identified(_table(spark, source, "documents").select("doc_id", "text", "lang", "source"))
    return found.select("doc_id", "language", "confidence", (F.col("language") != languages.UNKNOWN).alias("accepted"))


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and describe each page's record and payload."""
    path = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    archives.write_archives(_table(spark, source, "pages"), path)
    records = archives.read_archives(spark, path).select(
        "page_id", "record_type", "digest", F.octet_length("payload").cast("long").alias("bytes"), archives.payload_digest(F.col("payload")).alias("found")
    )
    records = cut(records)
    responses = records.where("record_type = 'response'").groupBy(F.col("found").alias("digest")).agg(F.min("page_id").alias("first"), F.first("bytes").alias("payload_bytes"))
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "digest").join(responses, "digest", "left")
    own = records.where("record_type = 'response'")
    return own.select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("found").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to")
    ).unionByName(revisits.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", F.col("first").alias("refers_to")))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """The secrets in each document, by form, and where they are."""
    found = secrets.with_secrets(_table(spark, source, "documents"), ["doc_id"])
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """The article of each page."""
    found = extraction.with_main_text(_table(spark, source, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Each document without passages of 200 bytes and more that also occur elsewhere."""
    kept = repeats.without_repeats(_table(spark, source, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return kept.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Each embedding along the components of all embeddings, scaled to a variance of one.

    Entries are counted in steps of 1/64 from a million below zero.
    """
    offset = 1_000_000
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + offset)
    rows = _table(spark, source, "embeddings").where(whitening.usable(F.col("embedding"))).select("vec_id", steps.alias("x"))
    length = whitening.usual_length(rows.select("x"))
    rows = rows.where(F.size("x") == length)
    vectors = whitening.distinct_vectors(rows.select("x"))
    fitted = whitening.fit(vectors, length, shift=offset)
    error = whitening.identity_error(vectors, fitted)
    found = rows.select("vec_id", whitening.applied(fitted)("x").alias("found")).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")
    )
    explained = F.array(*map(F.lit, fitted.explained)) if fitted.explained else F.array().cast("array<double>")
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def token_round_trip(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that these decode to.

    `vocabulary` is a rank file; by default `byte_bpe_multi_50k.tiktoken` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        content = file.read()
    encoded = _table(spark, source, "documents").select("doc_id", bytepairs.encoder(content)("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(bytepairs.packed("ids"), 256).alias("ids_sha256"),
        F.sha2(bytepairs.decoder(content)("ids").cast("binary"), 256).alias("decoded_sha256"),
    )
