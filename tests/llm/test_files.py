"""Test that direct file writes from tasks are atomic."""

import pytest

from tablecensus.llm.files import new_file


def test_file_appears_at_final_path_only_after_write_completes(tmp_path):
    with new_file(str(tmp_path / "shard 1")) as file:
        file.write(b"ids")
        assert not (tmp_path / "shard 1").exists()
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "shard 1": b"ids"
    }


def test_failed_write_cleans_up_and_preserves_existing_file(tmp_path):
    (tmp_path / "shard").write_bytes(b"whole")
    with pytest.raises(RuntimeError), new_file(str(tmp_path / "shard")) as file:
        file.write(b"half")
        raise RuntimeError("This failure is made up for the test")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "shard": b"whole"
    }
