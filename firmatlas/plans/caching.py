"""Jobs that maintain the geocode cache."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.operators import cache
from firmatlas.plans.exporting import exports
from firmatlas.plans.runs import Outcome, Run
from firmatlas.sources import cache_files as on_disk
from firmatlas.sources.scratch import pin


def refresh_cache(
    run: Run, replies: DataFrame | None, retry_errors: bool = False
) -> DataFrame:
    """Add any recorded geocoder replies to the cache table and return its contents.

    By default entries are immutable, including misses caused by errors, so no key is requested twice. With
    ``retry_errors``, errors are not cached and a hit overwrites a cached miss.
    """
    table = run.warehouse.cache
    label = run.label("refresh")
    if replies is None:
        return table.read()
    write_result = table.find(label)
    if not write_result and retry_errors:
        write_result = table.amend(
            pin(cache.build_retry_entries(table.read(), replies)), label
        )
    elif not write_result:
        write_result = table.append(
            pin(cache.build_new_entries(table.read(), replies)), label
        )
    return table.read(as_of=write_result.version.number)


def add_cache_entries(run: Run, step: str, entries: DataFrame) -> None:
    """Append the entries whose key is not cached yet. ``entries`` must be unique by key."""
    table = run.warehouse.cache
    label = run.label(step)
    if not table.find(label):
        table.append(
            entries.select(*cache.CACHE_COLUMNS).join(
                table.read(), "cache_key", "left_anti"
            ),
            label,
        )


def import_cache_files(run: Run, cache_files: DataFrame) -> Outcome:
    """Merge per-machine JSON cache files into the cache table without overwriting existing entries.

    ``cache_files`` either has a ``content`` column or lists files by ``uri``, which supports files of any size. The
    result's rows are the parsed entries, each with its source file.
    """

    def parse_entries() -> DataFrame:
        if "content" in cache_files.columns:
            return cache.parse_cache_files(cache_files)
        return cache.parse_cache_members(on_disk.read_json_members(cache_files))

    parsed = run.save("imported", parse_entries, {"hits": F.count_if(cache.is_hit())})
    add_cache_entries(
        run, "import", parsed.rows.withColumn("reply_id", F.lit(None).cast("bigint"))
    )
    return run.finish(
        "import cache files",
        parsed.rows,
        keys=parsed.counts["rows"],
        hits=parsed.counts["hits"],
    )


def sync_cache_files(
    run: Run, cache_files: DataFrame, path: str | None = None
) -> Outcome:
    """Run ``import_cache_files``, then export the full cache as one JSON cache file in a new version under ``path``.

    The result's rows are read back from that file. ``source`` is 'table' if the key was already cached, else 'file'.
    """
    table = run.warehouse.cache
    versions = exports(run, path, "cache")
    label = run.label("export")
    previous_cache = table.read(
        as_of=run.remember("cache-before-import", table.version_number)
    )
    import_result = import_cache_files(run, cache_files)
    version = versions.latest(label) or versions.add(
        label, partial(on_disk.write_cache_file, table.read())
    )

    file_path = (version.folder / on_disk.FILE_NAME).path
    entries = cache.parse_cache_members(
        on_disk.read_json_members(on_disk.list_cache_files(table.spark, file_path))
    )
    with_source = entries.join(
        previous_cache.selectExpr("cache_key", "'table' AS source"), "cache_key", "left"
    )
    rows = with_source.select(
        "cache_key", cache.is_hit().alias("is_hit"), "place.*", "source"
    ).fillna({"source": "file"})
    return run.finish(
        "exchange cache files",
        rows,
        import_result.rows,
        **import_result.report,
        file=file_path
    )
