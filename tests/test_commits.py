"""Tests for atomic publishing: after any interruption, a site's files are all old or all new."""

from pathlib import Path

import pytest

from tests.support import read_files, post, site, write_export
from waymark.operators.documents import SitemapLayout
from waymark.plans import publish
from waymark.storage.files import MAX_UNDO_BYTES, FileStore

LAYOUT = SitemapLayout(urls_per_file=2)


def write_sample_export(directory, site_ids, post_ids):
    sites = [site(n, inc_archives=False) for n in site_ids]
    return write_export(
        directory, sites=sites, posts=[post(s, n) for s in site_ids for n in post_ids]
    )


@pytest.fixture
def served(spark, tmp_path, output):
    """Publish three sites with two shards each and return the published files."""
    source = write_sample_export(tmp_path / "before", [1, 2, 3], [1, 2])
    publish.publish_sitemaps(spark, source, output=output, layout=LAYOUT)
    return read_files(f"{output}/www")


@pytest.fixture
def later(tmp_path):
    """Write an export with site 3 removed and three shards of new posts per remaining site."""
    return write_sample_export(tmp_path / "later", [1, 2], [5, 6, 7, 8])


@pytest.mark.parametrize("failing", ["a", "b", "c"])
def test_failed_rename_rolls_back_to_old_files(tmp_path, monkeypatch, failing):
    def failing_rename(store, staged_path, target):
        if target.endswith(f"/{failing}"):
            raise PermissionError(target)
        return original_rename(store, staged_path, target)

    store = FileStore((tmp_path / "www").as_uri())
    original_rename = FileStore._rename
    for name in "ac":
        store.put("", name, b"old")
    for name in "abc":
        store.stage("", name, b"new")
    staged_files = [(name, 0) for name in "abc"]

    with monkeypatch.context() as patch, pytest.raises(PermissionError):
        patch.setattr(FileStore, "_rename", failing_rename)
        store.promote("", staged_files)
    assert read_files(tmp_path / "www") == {"a": b"old", "c": b"old"}

    for _ in range(2):
        store.promote("", staged_files)
        assert read_files(tmp_path) == {f"www/{name}": b"new" for name in "abc"}


def test_staged_files_are_distributed_across_directories(tmp_path):
    store = FileStore((tmp_path / "www").as_uri())
    for n in range(500):
        store.stage(f"/s{n}", "sitemap.xml", b"")
    parent_dirs = [Path(name).parent for name in read_files(tmp_path / "www.drafts")]
    assert len(parent_dirs) == 500 and max(map(parent_dirs.count, parent_dirs)) < 25


def test_only_large_files_are_backed_up_on_disk_for_rollback(tmp_path, monkeypatch):
    def fail_last_rename(store, staged_path, target):
        if target.endswith("/last"):
            backup_sizes.extend(path.stat().st_size for path in tmp_path.rglob("*.old"))
            raise PermissionError(target)
        return original_rename(store, staged_path, target)

    store = FileStore((tmp_path / "www").as_uri())
    original_rename = FileStore._rename
    backup_sizes = []
    old_files = {
        "small": b"old",
        "empty": b"",
        "large": bytes(MAX_UNDO_BYTES + 1),
        "last": b"old",
    }
    for name, data in old_files.items():
        store.put("", name, data)
        store.stage("", name, b"new")

    monkeypatch.setattr(FileStore, "_rename", fail_last_rename)
    with pytest.raises(PermissionError):
        store.promote("", [(name, 0) for name in old_files])

    assert backup_sizes == [MAX_UNDO_BYTES + 1]
    assert read_files(tmp_path / "www") == old_files
    assert list(read_files(tmp_path / "www.drafts").values()) == [b"new"] * 4
