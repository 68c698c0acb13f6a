"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` with production settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    get,
    isnotnull,
    lit,
    octet_length,
    regexp_extract,
    sha1,
    size,
    when,
)

from tablecensus.llm.frames import materialize
from tablecensus.llm.jaccard import near_duplicate_groups
from tablecensus.llm.language import identify_languages, train_language_model
from tablecensus.llm.mixing import plan_mix, cyclic_weights
from tablecensus.llm.packing import chunk_documents, pack
from tablecensus.llm.ppm import train_ppm
from tablecensus.llm.quality import fit_log_ratios, evaluate_quality, trusted_documents
from tablecensus.llm.repeats import find_repeats
from tablecensus.llm.scoring import score_documents
from tablecensus.llm.search import quantise, top_inner_products
from tablecensus.llm.shards import read_sequences, write_shards
from tablecensus.llm.tokens import read_tokenizer
from tablecensus.llm.unigrams import train_unigrams, training_size
from tablecensus.llm.warc import assemble_captures, write_pages
from tablecensus.llm.warc_files import base32, read_records
from tablecensus.model import DEFAULT_RUN_TIME
from tablecensus.operators.skew import spread_join
from tablecensus.sources.inputs import input_path
from tablecensus.sources.storage import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and similarity to the documents labelled as good."""
    documents = read_table(spark, data_dir, "documents")
    trusted = trusted_documents(documents, read_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, fit_log_ratios(trusted, documents))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights and at most three copies of each document."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    documents = documents.withColumn("held_out", _in_fold(2, folds=4))
    predictions = identify_languages(
        documents, train_language_model(documents.filter("not held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every 100-byte substring that occurred earlier."""
    return find_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each page from its reassembled capture."""
    warc_dir = output_dir or new_folder(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), warc_dir, "pages", run_time)
    metadata_text = when(
        col("record_type") == "metadata", col("payload").cast("string")
    )
    records = read_records(spark, warc_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        regexp_extract(metadata_text, r"page-id: (-?\d+)", 1)
        .try_cast("long")
        .alias("page_id"),
        octet_length("payload").cast("long").alias("size"),
        when(col("record_type") == "response", sha1("payload")).alias("sha1"),
    )
    captures = assemble_captures(records).select(
        *(
            f"capture.{name}"
            for name in ("record_id", "record_type", "refers_to", "size", "sha1")
        ),
        get("metadata.page_id", 0).alias("page_id"),
        (1 + isnotnull("request").cast("int") + size("metadata")).alias("n_records"),
    )
    captures = materialize(captures)
    responses, revisits = (
        captures.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id as refers_to", "page_id as original_id", "size", "sha1"
    )
    resolved = spread_join(
        revisits.drop("size", "sha1"),
        originals,
        ["refers_to"],
        ["record_id"],
        how="left",
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        base32(col("sha1")).alias("payload_digest"),
        "record_type",
        col("original_id").alias("refers_to"),
        "n_records",
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte-level PPM model and a unigram baseline on 80% of the documents, then score all with both."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=5)
    training = documents.filter(~held_out)
    unigrams = train_unigrams(training)
    ppm = train_ppm(training, fold_case=True)
    return score_documents(documents, words=unigrams, ppm=ppm).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.n_events").alias("n_tokens"),
        "words.n_known",
        lit(training_size(unigrams)).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("ppm.log10").alias("score"),
        expr("-ppm.log10 / log10(2) / ppm.n_events").alias("bits_per_symbol"),
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shuffle_key: str = "epoch-1",
) -> DataFrame:
    """Write all documents' token ids as shuffled binary shards, then read them back as one row per sequence."""
    shard_dir = output_dir or new_folder(spark, "shards")
    documents = read_table(spark, data_dir, "documents")
    write_shards(
        documents,
        shard_dir,
        read_tokenizer(TOKENIZER_FILE, specials_as_text=True),
        END_ID,
        shuffle_key,
        SEQUENCE_LENGTH,
    )
    return (
        read_sequences(spark, shard_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def top_k_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` matches by exact integer inner product for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' token ids into training sequences and return each chunk's placement and checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, read_tokenizer(TOKENIZER_FILE), END_ID, SEQUENCE_LENGTH
    )
    checksummed = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens"
    )
    return pack(checksummed, SEQUENCE_LENGTH)
