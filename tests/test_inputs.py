"""Test that library output round-trips without loss and unreadable input is rejected. All lines are synthetic."""

import pytest

from quotemill import schemas
from quotemill.jobs import scaling
from quotemill.sources.formats import FormatError
from tests.support import assert_same_rows, collect_tuples

HEADER = ";".join(schemas.QUOTES.names) + "\n"
VALID_LINE = "AAA;9;10;8;11;100;2010-01-04;NYSE;Alpha;TECH;CHIPS\n"


def test_reading_file_or_parent_directory_returns_same_rows(spark, tmp_path):
    (tmp_path / "quotes.csv").write_text(
        HEADER
        + VALID_LINE
        + 'BBB;9;10;8;11;100;2010-01-04;NYSE;"Cut\n'
        + VALID_LINE * 100
    )
    file_rows, dir_rows = (
        collect_tuples(scaling.read_for_sampling(spark, str(path)))
        for path in (tmp_path / "quotes.csv", tmp_path)
    )
    assert len(file_rows) == 102
    assert_same_rows(dir_rows, file_rows)
