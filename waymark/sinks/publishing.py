"""Publish sitemap files to one folder per site under a shared document root.

Publishing has two phases. The `stage` functions lazily write staged files (`drafts`) on the
executors and return one row per document. The caller materializes those rows once and passes them
to `promote` only after all of them are complete. Retries produce identical bytes. A document that
is already published, both plain and gzipped, is not staged: its files are listed in `kept` and only
their modification time is updated.
"""

import gzip
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby, takewhile
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from waymark.functions import markup
from waymark.functions.urls import GZIPPED_SITEMAP_FILE, SITEMAP_FILE
from waymark.operators.documents import (
    SitemapLayout,
    render_index_documents,
    sitemap_documents,
)
from waymark.operators.joins import join_lookup
from waymark.storage.files import FileStore, get_task_attempt
from waymark.storage.scratch import materialize

GZIP_LEVEL = 9
EMPTY_DOCUMENT = (
    markup.XML_DECLARATION + markup.URLSET_START + markup.URLSET_END
).encode()

_FOLDER_ERROR_EXPR = r"""CASE
    WHEN host IS NULL THEN 'no_host'
    WHEN arrays_overlap(segments, array('', '.', '..')) THEN 'unsafe_segment'
    WHEN exists(segments, name -> octet_length(name) > 255 OR name RLIKE r'\x00')
        THEN 'unstorable_segment' END"""
# Ancestor folders in which a segment of this path would collide with a sitemap file name.
_CONFLICTING_FOLDERS_EXPR = r"""array_compact(transform(segments, (name, depth) -> if(
    name RLIKE r'\Asitemap(-[1-9][0-9]*)?[.]xml([.]gz)?\z',
    substring_index(folder, '/', depth + 1),
    NULL)))"""
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_STAGED_SCHEMA = "n_bytes long, problem string, drafts array<string>, kept array<string>, attempt int"


def resolve_site_folders(settings: DataFrame) -> DataFrame:
    """Return each site's `folder` under the document root, its `status` and its publish settings.

    The status is 'bad_home' if the home URL does not map to a safe folder, or if the folder collides
    with a published site's sitemap file; 'shared_folder' if another site has the same folder; and
    'published' otherwise. Rejected sites have a `reason`. Pass all sites to detect every conflict.
    """
    sites = settings.selectExpr(
        "site_id",
        "base",
        "host",
        "blog_public",
        "debug",
        "mobile_sitemap",
        "permalink_structure",
        "settings_digest",
        "extensions",
        "if(subdomain_install, '/' || host, '') || home_path AS folder",
        "slice(split(folder, '/'), 2, length(folder)) AS segments",
        f"{_FOLDER_ERROR_EXPR} AS fault",
    )
    sites = materialize(sites, "sites")
    valid_sites = sites.where("fault IS NULL")
    folder_counts = valid_sites.groupBy("folder").agg(expr("count(*) AS n_sites"))
    # No need to exclude folders that collide with a file: their subfolders collide with it too.
    file_conflicts = join_lookup(
        valid_sites.selectExpr(
            "site_id", f"explode({_CONFLICTING_FOLDERS_EXPR}) AS folder"
        ),
        folder_counts.where("n_sites = 1"),
        ["folder"],
        ["site_id"],
        "left_semi",
    ).selectExpr("site_id", "'file_of_another_site' AS clash")
    return (
        join_lookup(
            sites, folder_counts.where("n_sites > 1"), ["folder"], ["site_id"], "left"
        )
        .join(file_conflicts.distinct(), "site_id", "left")
        .withColumn("fault", coalesce("fault", "clash"))
        .selectExpr(
            "* EXCEPT (folder, segments, fault, clash, n_sites)",
            "if(fault IS NULL, folder, NULL) AS folder",
            "nvl2(fault, 'bad_home', nvl2(n_sites, 'shared_folder', 'published')) AS status",
            "coalesce(fault, 'folder_of_' || n_sites || '_sites') AS reason",
        )
    )


def get_publishable_sites(settings: DataFrame) -> DataFrame:
    """Return the `resolve_site_folders` rows for sites with a valid, unshared folder."""
    return resolve_site_folders(settings).where("status = 'published'")


def stage_sitemaps(
    entries: DataFrame, sites: DataFrame, store: FileStore, layout: SitemapLayout
) -> DataFrame:
    """Stage plain and gzipped sitemaps for `sites`, as returned by `get_publishable_sites`.

    A site that fits in one file gets `sitemap.xml`; larger sites get `sitemap-N.xml` shards. Returns
    one row per shard, like `sitemap_documents`, with the document replaced by `n_bytes`, the staged
    file names and any `problem` that would make crawlers reject the file.
    """
    stage_batch = partial(_stage_documents, store=store, max_bytes=layout.max_bytes)
    return sitemap_documents(entries, sites, layout, stage_batch, _STAGED_SCHEMA)


def stage_indexes(
    shards: DataFrame, store: FileStore, layout: SitemapLayout
) -> DataFrame:
    """Stage `sitemap.xml` as the sitemap index of each site with multiple `shards`."""
    return _stage(render_index_documents(shards, layout), store)


def stage_withdrawals(folders: DataFrame, store: FileStore) -> DataFrame:
    """Stage an empty replacement for every sitemap file in each `folder`, so none lists any URLs."""
    file = expr(f"struct(folder, '{SITEMAP_FILE}' AS file_name, 1 AS n_shards) AS file")
    return _stage(
        folders.select(file, lit(EMPTY_DOCUMENT.decode()).alias("document")), store
    )


def promote(staged: DataFrame, store: FileStore) -> None:
    """Move staged files into place, all or nothing per site: shards first, then the index.

    A single task renames all of a site's files. It copies no data and holds only the file names.
    """

    def promote_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        documents = (document for batch in batches for document in batch.to_pylist())
        for folder, rows in groupby(documents, itemgetter("folder")):
            site_rows = list(rows)
            store.promote(
                folder,
                [(name, row["attempt"]) for row in site_rows for name in row["drafts"]],
            )
            for name in (name for row in site_rows for name in row["kept"]):
                store.touch(folder, name)
        return iter(())

    n_partitions = staged.sparkSession.sparkContext.defaultParallelism
    sorted_files = (
        staged.repartition(n_partitions, "folder")
        .sortWithinPartitions("folder", col("file_name") == SITEMAP_FILE, "file_name")
        .select("folder", "drafts", "kept", "attempt")
    )
    sorted_files.mapInArrow(promote_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def with_advertised_file(sites: DataFrame, store: FileStore) -> DataFrame:
    """Add `file_name`: the site's gzipped sitemap if it exists, else the plain one, else null.

    The folders are checked once, eagerly, when this function is called.
    """

    def add_file_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_names = [
                next(
                    filter(
                        partial(store.has, folder), (GZIPPED_SITEMAP_FILE, SITEMAP_FILE)
                    ),
                    None,
                )
                for folder in batch["folder"].to_pylist()
            ]
            yield batch.append_column("file_name", pa.array(file_names, pa.string()))

    n_partitions = sites.sparkSession.sparkContext.defaultParallelism
    schema = StructType([*sites.schema]).add("file_name", "string")
    return materialize(
        sites.repartition(n_partitions, "site_id").mapInArrow(add_file_name, schema),
        "found",
    )


def compress(data: bytes) -> bytes:
    """Gzip `data` without a timestamp, so the output is deterministic."""
    return gzip.compress(data, GZIP_LEVEL, mtime=0)


def _stage(documents: DataFrame, store: FileStore) -> DataFrame:
    schema = StructType([documents.schema["file"], *StructType.fromDDL(_STAGED_SCHEMA)])
    stage_batch = partial(
        _stage_documents, store=store, max_bytes=SitemapLayout().max_bytes
    )
    staged = documents.mapInArrow(lambda batches: map(stage_batch, batches), schema)
    return staged.selectExpr("file.*", "* EXCEPT (file)")


def _stage_documents(
    batch: pa.RecordBatch, store: FileStore, max_bytes: int
) -> pa.RecordBatch:
    """Stage each `document` and replace that column with the `_STAGED_SCHEMA` columns."""
    staged_files, unchanged_files = [], []
    for file, document in zip(batch["file"].to_pylist(), batch["document"]):
        contents = {file["file_name"]: document.as_buffer().to_pybytes()}
        if file["file_name"] == SITEMAP_FILE:
            contents |= dict.fromkeys(_find_stale_shards(store, file), EMPTY_DOCUMENT)
        staged_files.append([])
        unchanged_files.append([])
        for name, data in contents.items():
            if store.can_touch and _is_already_published(
                store, file["folder"], name, data
            ):
                unchanged_files[-1] += (name, f"{name}.gz")
            else:
                store.stage(file["folder"], name, data)
                store.stage(file["folder"], f"{name}.gz", compress(data))
                staged_files[-1] += (name, f"{name}.gz")

    sizes = pc.binary_length(batch["document"]).cast(pa.int64())
    problems = pc.if_else(
        pc.match_substring_regex(batch["document"], _INVALID_XML_CHARS_PATTERN),
        "forbidden_character",
        pc.if_else(pc.greater(sizes, max_bytes), "file_too_large", None),
    )
    return (
        batch.drop_columns("document")
        .append_column("n_bytes", sizes)
        .append_column("problem", problems)
        .append_column("drafts", pa.array(staged_files, pa.list_(pa.string())))
        .append_column("kept", pa.array(unchanged_files, pa.list_(pa.string())))
        .append_column(
            "attempt", pa.array([get_task_attempt()] * len(batch), pa.int32())
        )
    )


def _is_already_published(
    store: FileStore, folder: str, name: str, data: bytes
) -> bool:
    """Check whether both the plain and the gzipped file already contain `data`.

    Compares file contents rather than metadata, so corrupt files get replaced.
    """
    try:
        return (
            store.holds(folder, name, data)
            and gzip.decompress(store.get(folder, f"{name}.gz")) == data
        )
    except (OSError, EOFError, zlib.error):
        return False


def _find_stale_shards(store: FileStore, file: dict) -> Iterator[str]:
    """Return the shards left over from an earlier, larger build that are no longer referenced.

    They are republished as empty sitemaps, so they list no URLs but a crawler with the old index
    still gets a valid response. Publishing never deletes a file from a site's folder.
    """
    first_stale_shard = file["n_shards"] + 1 if file["n_shards"] > 1 else 1
    names = (f"sitemap-{shard}.xml" for shard in count(first_stale_shard))
    return takewhile(partial(store.has, file["folder"]), names)
