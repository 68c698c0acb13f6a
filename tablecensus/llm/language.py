"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training shuffles only bucket counts. The log-probability matrix is broadcast, so prediction needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, when

from tablecensus.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    count_values,
)
from tablecensus.llm.frames import materialize
from tablecensus.llm.texts import SLICE_BYTES, Texts, binary_column, iter_text_slices

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
SMOOTHING = 0.1

# Caps the broadcast matrix at 256 MB.
MAX_LANGUAGES = 512


class LanguageModel(NamedTuple):
    """Naive Bayes parameters. Row ``i`` of ``log_probabilities`` holds the per-bucket values for ``languages[i]``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _lowercase_code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts and each text's offset into them."""
    strings = [
        text.decode(errors="replace").lower()
        for text in binary_column(*texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.array([len(string) for string in strings], np.int64)
    )


def _ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the text index and hash bucket of every n-gram."""
    code_points, offsets = _lowercase_code_points(texts)
    text_ids = segment_ids(offsets).astype(np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(min(LONGEST_NGRAM, len(code_points))):
        count = len(code_points) - shift
        hashes = (hashes[:count] + code_points[shift:]) * 0x9E3779B1
        hashes ^= hashes >> 15
        within_text = text_ids[:count] == text_ids[shift:]
        yield text_ids[:count][within_text], hashes[within_text] * 0x85EBCA6B >> (
            32 - BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts by language and bucket. Bucket -1 holds the document count."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for _, texts in iter_text_slices(language_texts):
                for _, buckets in _ngrams(texts):
                    counts += np.bincount(buckets, minlength=len(counts))
            nonzero = np.flatnonzero(counts)
            buckets = np.append(nonzero, -1)
            hits = np.append(counts[nonzero], len(language_texts))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(hits)),
                    "bucket": buckets,
                    "hits": hits,
                }
            )


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and a letter in ``text``. Rows are not deduplicated."""
    examples = labelled.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket long, hits long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("hits").alias("hits"))
    )
    if (n_languages := totals.filter("bucket < 0").count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{n_languages} different values of lang are more than the {MAX_LANGUAGES} that a model holds"
        )

    table = totals.toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    rows = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[rows, table["bucket"].to_numpy()] = table["hits"].to_numpy()
    doc_counts = counts[:, -1]
    ngram_counts = counts[:, :-1] + SMOOTHING
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _log_likelihoods(texts: Texts, log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the sparse count matrix (texts x buckets) by the log probabilities (buckets x languages)."""
    cell_dtype = np.min_scalar_type(len(texts.offsets) << BUCKET_BITS)
    ngram_cells = [
        text_ids.astype(cell_dtype) << BUCKET_BITS | buckets
        for text_ids, buckets in _ngrams(texts)
    ]
    cells, counts = count_values(
        np.concatenate([np.empty(0, cell_dtype), *ngram_cells])
    )
    row_offsets = np.searchsorted(
        cells, np.arange(len(texts.offsets), dtype=cell_dtype) << BUCKET_BITS
    )
    columns, counts = (cells & ((1 << BUCKET_BITS) - 1)).astype(np.intp), counts.astype(
        np.float64
    )
    return np.stack(
        [
            segment_sums(weights.take(columns) * counts, row_offsets)
            for weights in log_probabilities
        ],
        axis=1,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Only ``text`` is read. All columns are preserved, except that
    existing ``lang_pred`` and ``score`` columns are overwritten. Each input row, duplicate or not, yields one row.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    languages = model.languages
    log_priors = model.log_priors
    log_probs_bc = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf("lang string, posterior double")
    def predict(column: pa.Array) -> pa.Array:
        log_likelihoods = [
            _log_likelihoods(texts, log_probs_bc.value)
            for _, texts in iter_text_slices(column, SLICE_BYTES // LONGEST_NGRAM)
        ]
        log_joint = np.concatenate(log_likelihoods) + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = pa.array(languages).take(log_joint.argmax(axis=1))
        return pa.record_batch(
            {"lang": labels, "posterior": posterior}
        ).to_struct_array()

    has_letter = col("text").rlike(r"\p{L}")
    prediction = predict("text")
    return documents.withColumns(
        {
            "lang_pred": when(has_letter, prediction.lang).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction.posterior).otherwise(0.0),
        }
    )
