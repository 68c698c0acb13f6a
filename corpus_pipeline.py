"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tablecensus.llm.jaccard import drop_near_duplicates
from tablecensus.llm.jobs import (
    END_ID,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_table,
)
from tablecensus.llm.mixing import mix_documents, cyclic_weights
from tablecensus.llm.packing import chunk_documents, pack
from tablecensus.llm.quality import fit_log_ratios, filter_by_quality, trusted_documents
from tablecensus.llm.repeats import remove_repeats
from tablecensus.llm.tokens import read_tokenizer
from tablecensus.sources.storage import open_store, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to those labeled as trusted in ``sf_dir``."""
    trusted_docs = trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, fit_log_ratios(trusted_docs, docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Rows without words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of any 100-byte passage and drop documents that become empty."""
    deduped_docs = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Upsampled copies keep their id."""
    return mix_documents(docs, cyclic_weights(*SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and assign each chunk a position in a training sequence."""
    chunks = chunk_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_ID, SEQUENCE_LENGTH
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is committed as Parquet. A rerun with the same ``output_dir`` resumes after the last
    completed stage.
    """
    store = open_store(spark, output_dir, "corpus")
    docs = (
        store.read_latest("result")
        if store.latest
        else read_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES:
        if not store.has(name):
            with scratch_scope(spark), store.commit(name) as folder:
                stage(spark, docs, sf_dir).write.parquet(f"{folder}/result")
            docs = store.read_latest("result")
    return docs
