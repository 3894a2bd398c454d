"""Fault injection helpers that fail a job at commit time or corrupt files it must not read."""

from contextlib import contextmanager
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tidelex.support.files import Location


@contextmanager
def stopped_at_commit(after_publishing: bool = False):
    """Fail the enclosed job once its data is written, just before or after the commit rename."""
    original_rename = Location.rename_to

    def failing_rename(staging: Location, target: Location) -> None:
        if after_publishing:
            original_rename(staging, target)
        raise InterruptedError("stopped by the test")

    with patch.object(Location, "rename_to", failing_rename), pytest.raises(
        Exception, match="by the test"
    ):
        yield


@contextmanager
def unreadable(*parquet_files: Path, except_for: str | None = None):
    """Temporarily corrupt Parquet column chunks, keeping statistics intact for data skipping."""
    originals = {path: path.read_bytes() for path in parquet_files}
    for path, content in originals.items():
        corrupted = bytearray(content)
        footer = pq.read_metadata(path)
        for row_group, col_idx in product(
            range(footer.num_row_groups), range(footer.num_columns)
        ):
            column = footer.row_group(row_group).column(col_idx)
            if column.path_in_schema != except_for:
                start = column.dictionary_page_offset or column.data_page_offset
                corrupted[start : start + 8] = b"\xff" * 8
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        path.write_bytes(corrupted)
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)
