"""Test that sequence packing places every token exactly once and fills sequences nearly to capacity."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablecensus.llm.jobs import read_table, sequence_packing
from tablecensus.llm.packing import (
    PackingPattern,
    assemble_sequences,
    chunk_documents,
    pack,
    shortest_pack_first,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_contiguous_packing(chunks, capacity):
    """Assert that chunks are packed contiguously within capacity, and return the overall fill ratio."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == [*range(len(sequence_lengths))]
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / len(sequence_lengths) / capacity


def reference_token_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = np.array(encode(text), "<u4")
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, len(token_ids), start, len(chunk), chunk.tobytes()


def test_assigns_chunks_to_shortest_sequences_first():
    assert shortest_pack_first({7: 1, 6: 2, 3: 1, 2: 1}, 10) == [
        PackingPattern(9, (6, 3), 1),
        PackingPattern(8, (6, 2), 1),
        PackingPattern(7, (7,), 1),
    ]


def test_trillion_equal_length_chunks_produce_one_full_pattern():
    assert shortest_pack_first({512: 10**12}, 2048) == [
        PackingPattern(2048, (512,) * 4, 10**12 // 4)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.count > 0 and 0 < pattern.used == sum(pattern.lengths) <= 40
        for length in pattern.lengths:
            packed_counts[length] += pattern.count
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(40)),
        " the" * 47,
        " the" * 48,
        generate_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, texts[3])] * 30]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    packed_df = pack(chunk_documents(documents_df, tokenizer, 1, 48), 48)
    assert_same_rows(
        collect_rows(packed_df.drop("sequence_id", "offset")),
        [*reference_token_chunks(rows, plain_ids, 48)],
    )
    chunks = packed_df.collect()
    assert_contiguous_packing(chunks, 48)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=7).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.doc_id in sequences[chunk.sequence_id].doc_ids


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (i, 0, i, length, b"\x05\0\0\0" * length) for i, length in enumerate((3, 4))
    ]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(packed_df, 6, pad_id=300).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [5, 5, 5, 300, 300, 300],
        [5] * 4,
    ]


def test_packing_is_independent_of_partitioning_and_column_name_collisions(spark):
    chunks_df = spark.range(300).selectExpr(
        "id as doc_id", "0L as start", "id % 7 + 1 as length"
    )
    chunks_df = with_clashing_columns(chunks_df).withColumn("offset", lit("replaced"))
    packed_df = pack(chunks_df, 16)
    assert_same_rows(
        collect_rows(packed_df), collect_rows(pack(chunks_df.repartition(3), 16))
    )
    assert_clashing_columns_preserved(packed_df)
    with pytest.raises(ValueError, match="from 1 to 6"):
        pack(chunks_df, 6)


def test_job_matches_reference_chunks_with_high_fill_ratio(
    spark, medium_dir, plain_ids
):
    chunks = sequence_packing(spark, medium_dir).collect()
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_token_chunks(rows, plain_ids, 2048)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.doc_tokens, row.start, row.length, row.ids_crc32)
            for row in chunks
        ],
        expected,
    )
    assert assert_contiguous_packing(chunks, 2048) > 0.99


def test_empty_input(spark, empty_dir):
    assert sequence_packing(spark, empty_dir).collect() == []
