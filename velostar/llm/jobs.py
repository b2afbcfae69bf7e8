"""Runnable corpus jobs: each takes a session and the folder of raw tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import exact_copies, katz, line_runs, mixing, near_copies, periodic, quality, secret_scan, toxicity, wavelet_shards, word_bpe
from velostar.llm.common import crc32_of_id
from velostar.plans.storage import shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/documents.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def fresh_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def common_lines_dropped(spark: SparkSession, raw_dir: str, batches: int = 4) -> DataFrame:
    """Documents without the lines that ten or more of them share; files arrive in batches."""
    docs = documents(spark, raw_dir)
    files = sorted(docs.inputFiles())
    runs = line_runs.LineRuns(spark, min_docs=10)
    size = -(-len(files) // batches)
    for start in range(0, len(files), max(1, size)):
        runs.add(spark.read.schema(docs.schema).parquet(*files[start : start + size]))
    cleaned = line_runs.drop_common_lines(docs.select("doc_id", "text"), runs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("clean_text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, raw_dir: str, max_trusted: int = 20_000) -> DataFrame:
    """Which documents read like those labelled as good, and are neither short nor repetitive.

    The trusted text is that of at most ``max_trusted`` documents with a good label, the same ones in every
    run. So few ids always fit beside each task, and no text moves to find its label.
    """
    docs = documents(spark, raw_dir).select("doc_id", "text")
    good = spark.read.parquet(f"{raw_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(True))
    scored = quality.quality_scores(docs, docs.join(F.broadcast(trusted), "doc_id", "left"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def toxicity_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without a fifth of the labels, which is held out."""
    docs = documents(spark, raw_dir).select("doc_id", "text")
    held_out = crc32_of_id(F.col("doc_id")) % 5 == 0
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_found(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where each document holds secrets, through a ledger that scans every distinct text once."""
    docs = documents(spark, raw_dir).select("doc_id", "text")
    ledger = secret_scan.BlobLedger(spark, fresh_folder(spark, "secret-ledger"))
    ledger.scan(docs)
    found = secret_scan.findings_by_document(docs, ledger)
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    base = secret_scan.span_list(of("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("findings")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = word_bpe.encode(documents(spark, raw_dir).select("doc_id", "text"), tokenizer_path())
    decoded = word_bpe.decode(encoded, tokenizer_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The places of every document in a mixture that lifts small sources, by repeating them."""
    docs = documents(spark, raw_dir).select("doc_id", "source")
    return mixing.mix(docs, mixing.flattened_weights(docs), repeat=True)


def token_shards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Documents as read back from the token shards written for the whole corpus."""
    shards = wavelet_shards.write_shards(documents(spark, raw_dir), tokenizer_path(), fresh_folder(spark, "token-shards"), END_ID)
    read = wavelet_shards.read_documents(shards)
    return read.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def exact_copies_found(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_copies.exact_copies(documents(spark, raw_dir))


def near_copies_linked(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of documents whose texts are near copies of each other."""
    return near_copies.near_copies(documents(spark, raw_dir))


def language_model_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How likely a language model finds every document; a tenth of them are not learnt from."""
    docs = documents(spark, raw_dir).select("doc_id", "text", (crc32_of_id(F.col("doc_id")) % 10 == 0).alias("held_out"))
    model, ngrams = katz.train(docs.where("not held_out").select("text"))
    return katz.score(docs, "held_out", model, ngrams).withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))


def periodic_runs_found(docs: DataFrame) -> DataFrame:
    """How many periodic passages each document has, the longest, and digests of all of them and of the
    text without their repetitions."""
    found = periodic.with_periodic_runs(docs.select("doc_id", "text"))
    # The longest run; of equally long ones the first, then the one with the smallest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"longest.{name}").alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
