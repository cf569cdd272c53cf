import random

import numpy as np
import pytest

from skyledger.llm.token_counts import find_document_spans, list_token_files
from tests.support import make_df, rows

COLUMNS = (
    "substring_index(file, '/', -1)",
    "ordinal",
    "start",
    "n_tokens",
    "terminated",
)


@pytest.mark.parametrize(
    ("dtype", "separator", "block_tokens"),
    [("<u2", 256, 1), ("<u2", 0, 7), (">u4", 70_000, 4096)],
)
def test_document_spans_are_merged_across_blocks(
    spark, tmp_path, dtype, separator, block_tokens
):
    rng, expected = random.Random(0), []
    doc_lengths_by_file = {
        "a b%20.bin": [0, 0, 5, 6, 7, 60, 0, 1, 13],
        "c.bin": [40],
        "d.bin": [6, 6],
    }
    for name, lengths in doc_lengths_by_file.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(tokens), length, True))
            # When adjacent, these ids can form the separator's bytes across a token boundary.
            tokens += [*rng.choices([1, 255, 257, 512], k=length), separator]
        np.array(tokens, dtype).tofile(tmp_path / name)
    spans = find_document_spans(
        list_token_files(spark, str(tmp_path)), separator, dtype, block_tokens
    )
    assert rows(spans, *COLUMNS) == expected


def test_handles_truncated_and_empty_files_and_duplicate_or_null_listing_rows(
    spark, tmp_path
):
    (tmp_path / "cut.bin").write_bytes(
        np.array([5, 9, 5, 5, 5], "<u2").tobytes() + b"\x09"
    )
    (tmp_path / "open.bin").write_bytes(np.array([5, 5, 5, 5], "<u2").tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    files = list_token_files(spark, str(tmp_path))
    invalid_entries = make_df(
        spark, [(None, 8), ("missing", None)], "file string, size bigint"
    )
    listing = (
        files.union(files)
        .union(invalid_entries)
        .selectExpr("*", "1 AS tokens", "2 AS first")
    )
    assert rows(find_document_spans(listing, 9, block_tokens=2), *COLUMNS) == [
        ("cut.bin", 0, 0, 1, True),
        ("cut.bin", 1, 2, 3, False),
        ("open.bin", 0, 0, 4, False),
    ]
    assert rows(find_document_spans(files.filter("FALSE"), 9)) == []
