"""Tests for the URL count and byte size limits on sitemap files."""

import gzip
import random
import re
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pytest
from waymark.operators.documents import SitemapLayout
from waymark.plans import publish


def reference_shards(
    sizes: list[int], max_bytes: int, max_rows: int
) -> list[list[int]]:
    """Pack rows into shards in order and return the row indices of each shard."""
    shards, used_bytes = [[]], 0
    for index, size in enumerate(sizes):
        if shards[-1] and (
            used_bytes + size > max_bytes or len(shards[-1]) == max_rows
        ):
            shards, used_bytes = [*shards, []], 0
        shards[-1].append(index)
        used_bytes += size
    return shards


def encode_loc(loc: str) -> str:
    return quote(loc, safe=bytes(range(33, 127)))


@pytest.mark.parametrize(
    "wrong", [{"bytes_per_file": 0}, {"on_invalid": "?"}, {"generator": "--"}]
)
def test_rejects_invalid_layout(wrong):
    with pytest.raises(ValueError):
        SitemapLayout(**wrong)
