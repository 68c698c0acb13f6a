"""Tests for shards written in training order: lossless round trips, resumed reads and the shuffle permutation."""

import numpy as np
import pytest

from tablecensus.llm.feistel import permute, unpermute
from tablecensus.llm.files import new_file
from tablecensus.llm.jobs import token_shards
from tablecensus.llm.shards import read_sequences, stream_sequences, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective_and_unpermute_inverts_it(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == [*range(size)] == unpermute(slots, size, "key").tolist()


def test_permute_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(20_000)
    perm_a, perm_b = (permute(indices, 3 * 10**11, key) for key in ("one", "other"))
    assert all(
        abs(np.corrcoef(*pair)[0, 1]) < 0.03
        for pair in ((indices, perm_a), (perm_a, perm_b), (perm_a[1:], perm_a[:-1]))
    )
    with pytest.raises(ValueError, match="from 0 to 4"):
        permute(np.array([5]), 5, "key")


def test_round_trip_preserves_edge_case_documents(
    spark, tmp_path, tokenizer, plain_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    rows = [*enumerate(texts), *[(90, "a repeated row")] * 20, (None, "no id")]
    documents_df = with_clashing_columns(create_documents_df(spark, reversed(rows)))
    output_dir = tmp_path / "first 100%"
    layout = write_shards(
        documents_df,
        str(output_dir),
        tokenizer,
        1,
        "key",
        sequence_length=50,
        sequences_per_shard=200,
    )

    token_ids = [token for _, text in rows for token in plain_ids(text)]
    sequences = np.array(token_ids + [1] * (-len(token_ids) % 50), "<u2").reshape(
        -1, 50
    )
    shuffled = sequences[
        np.argsort(permute(np.arange(len(sequences)), len(sequences), "key"))
    ]
    shards = [path.read_bytes() for path in sorted(output_dir.glob("*.bin"))]
    assert b"".join(shards) == shuffled.tobytes() and {
        len(shard) for shard in shards[:-1]
    } == {200 * 50 * 2}
    assert (layout.n_tokens, layout.n_shards) == (len(token_ids), len(shards))

    index_rows = (
        spark.read.parquet(f"{output_dir}/documents").orderBy("position").collect()
    )
    actual = [
        (row.doc_id, token_ids[row.position : row.position + row.n_tokens])
        for row in index_rows
    ]
    assert actual == [(doc_id, plain_ids(text)) for doc_id, text in rows]

    for first_slot in 0, 200, 333, len(sequences):
        assert [
            seq.tolist() for seq in stream_sequences(str(output_dir), first_slot)
        ] == shuffled[first_slot:].tolist()
    resumed_rows = read_sequences(spark, str(output_dir), first_slot=333).collect()
    assert [row.slot for row in resumed_rows] == [*range(333, len(sequences))]
    for row in resumed_rows:
        assert (
            row.ids
            == sequences[row.sequence_id].tobytes()
            == shards[row.shard][row.byte_offset :][:100]
        )

    write_shards(
        documents_df.repartition(5),
        str(tmp_path / "second"),
        tokenizer,
        1,
        "key",
        50,
        200,
        passes=1,
    )
    assert [
        path.read_bytes() for path in sorted(tmp_path.glob("second/*.bin"))
    ] == shards


def test_large_document_is_not_copied_per_sequence(spark, tmp_path, tokenizer):
    layout = write_shards(
        create_documents_df(spark, [(1, " the" * 3_000_000)]),
        str(tmp_path),
        tokenizer,
        1,
        "key",
        256,
    )
    assert layout.n_tokens == 3_000_001


def test_write_shards_uses_four_bytes_for_large_ids_and_rejects_existing_output(
    spark, tmp_path, tokenizer
):
    documents_df = create_documents_df(spark, [(1, "a")])
    write_shards(
        documents_df, str(tmp_path), tokenizer, 70_000, "key", sequence_length=3
    )
    assert [seq.tolist() for seq in stream_sequences(str(tmp_path))] == [
        [64, 70_000, 70_000]
    ]
    with pytest.raises(FileExistsError):
        write_shards(documents_df, str(tmp_path), tokenizer, 1, "key")


def test_new_file_discards_failed_write_and_overwrites_on_retry(tmp_path):
    path = tmp_path / "shard.bin"
    with pytest.raises(OSError, match="lost"), new_file(str(path)) as file:
        file.write(b"half")
        raise OSError("lost")
    assert not path.exists()
    for content in b"first", b"second":
        with new_file(f"file:{path}") as file:
            file.write(content)
    assert path.read_bytes() == b"second"


def test_job_lists_every_slot_once(spark, small_dir):
    rows = token_shards(spark, small_dir).collect()
    assert (
        sorted(row.slot for row in rows)
        == sorted(row.sequence_id for row in rows)
        == [*range(len(rows))]
    )
    assert sum(row.n_tokens == 2048 for row in rows) >= len(rows) - 1 > 0


def test_handles_empty_input(spark, empty_dir):
    assert token_shards(spark, empty_dir).collect() == []
