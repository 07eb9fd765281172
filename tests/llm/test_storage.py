"""Test that writes are atomic: failed or concurrent task attempts never leave partial files."""

from __future__ import annotations

import pytest

from waymarts.llm import storage


def test_failed_write_preserves_existing_file(tmp_path):
    target = tmp_path / "part-0"
    with storage.create(target.as_uri()) as file:
        file.write(b"whole")
    with pytest.raises(InterruptedError), storage.create(target.as_uri()) as file:
        file.write(b"wh")
        raise InterruptedError
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"whole"


def test_concurrent_writes_commit_atomically(tmp_path):
    target = tmp_path / "new folder" / "part-0"
    with storage.create(target.as_uri()) as slow_writer:
        slow_writer.write(b"wh")
        assert not target.exists()
        with storage.create(target.as_uri()) as fast_writer:
            fast_writer.write(b"whole")
        assert target.read_bytes() == b"whole"
        slow_writer.write(b"ole")
    assert list(target.parent.iterdir()) == [target] and target.read_bytes() == b"whole"
