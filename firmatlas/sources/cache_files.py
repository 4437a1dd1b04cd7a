"""Read and write per-machine cache files: a JSON object of any size that maps cache keys to a place or null.

A file is split at its top-level commas, and each chunk is parsed as a separate object. The file is valid if and only
if every chunk is, so no task has to load the whole file.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.json_text import to_json_literal
from firmatlas.operators.cache import is_hit
from firmatlas.operators.joins import lookup
from firmatlas.sources.byte_ranges import ByteRange, find_next_boundary, read_ranges
from firmatlas.sources.folders import Location
from firmatlas.sources.scratch import pin
from firmatlas.sources.task_files import list_files_df, write_concatenated_files

FILE_NAME = "geocode_cache.json"

# A byte that follows a non-backslash byte is never escaped, so it is safe to split there.
_NON_BACKSLASH_PATTERN = re.compile(rb"[^\\]")
_STRUCTURAL_BYTE_MASK = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])

_SEARCH_BYTES = 16 << 10


def list_cache_files(spark: SparkSession, path: str) -> DataFrame:
    """List a cache file or a folder of them. ``saved_at`` is the modification time; ``file_id`` follows name order."""
    return list_files_df(spark, path).selectExpr(
        "uri", "length", "file_id", "modified_at AS saved_at"
    )


def read_json_members(files: DataFrame) -> DataFrame:
    """Read each file's top-level members as ``key``, ``value`` (JSON text) and ``pos`` (sort order within the file).

    A file that is not a single valid UTF-8 JSON object yields no rows, even if only its last byte is missing.
    """
    members_df = pin(
        read_ranges(
            files,
            _NON_BACKSLASH_PATTERN,
            _compute_depth_change,
            _read_range_members,
            "pos long, key string, value string",
        )
    )
    invalid_files_df = pin(members_df.where("pos IS NULL").select("file_id").distinct())
    return lookup(members_df, invalid_files_df, "file_id", "anti")


def write_cache_file(cache: DataFrame, folder: Location) -> None:
    """Write the cache as ``FILE_NAME`` in a new folder: sorted by key, indented by two spaces, non-ASCII unescaped."""
    if cache.isEmpty():
        return (folder / FILE_NAME).write_json({})

    def format_field(name: str, literal: Column) -> Column:
        return F.when(
            F.col("place")[name].isNotNull(),
            F.concat(F.lit(f'    "{name}": '), literal),
        )

    fields = [
        format_field(name, F.col("place")[name].cast("string"))
        for name in ("latitude", "longitude")
    ]
    fields += [
        format_field(name, to_json_literal(F.col("place")[name]))
        for name in ("display_name", "location_type")
    ]
    value = F.when(
        is_hit(), F.concat(F.lit("{\n"), F.concat_ws(",\n", *fields), F.lit("\n  }"))
    ).otherwise("null")
    member = F.concat(
        F.lit("  "), to_json_literal(F.col("cache_key")), F.lit(": "), value
    )
    members_df = cache.select(F.lit(FILE_NAME).alias("name"), member.alias("text"))
    write_concatenated_files(members_df, folder, ["text"], "{\n", ",\n", "\n}")


def _scan_json_structure(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and byte values of brackets, commas and unescaped quotes, and the quote parity at each."""
    masked_data = data.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(
        np.frombuffer(masked_data.translate(_STRUCTURAL_BYTE_MASK), bool)
    )
    tokens = np.frombuffer(masked_data, np.uint8)[offsets]
    return offsets, tokens, np.logical_xor.accumulate(tokens == ord('"'))


def _compute_depth_change(data: bytes) -> list[tuple[bool, int]]:
    _, tokens, quote_parity = _scan_json_structure(data)
    flips_state = bool(len(quote_parity) and quote_parity[-1])
    return [
        (
            in_quotes != flips_state,
            int(_DEPTH_DELTAS[tokens[quote_parity == in_quotes]].sum()),
        )
        for in_quotes in (False, True)
    ]


def _find_next_member_comma(
    file: pa.NativeFile, start: int, stop: int, in_quotes: bool, depth: int
) -> int | None:
    """Return the offset of the next top-level comma, if any, given the quote state and nesting depth at ``start``."""
    while start < stop:
        end = min(
            find_next_boundary(file, start + _SEARCH_BYTES, _NON_BACKSLASH_PATTERN),
            stop,
        )
        offsets, tokens, quote_parity = _scan_json_structure(
            file.read_at(end - start, start)
        )
        depths = depth + np.cumsum(_DEPTH_DELTAS[tokens] * (quote_parity == in_quotes))
        if len(
            comma_offsets := offsets[
                (tokens == ord(",")) & (quote_parity == in_quotes) & (depths == 1)
            ]
        ):
            return start + int(comma_offsets[0])
        if len(offsets):
            in_quotes = in_quotes != quote_parity[-1]
            depth = depths[-1]
        start = end
    return None


def _piece(file: pa.NativeFile, part: ByteRange) -> tuple[int, dict]:
    """Parse the members that follow the range's top-level commas or start the file; return (start offset, members)."""
    if part.file_count:
        raise ValueError("the brackets of the file do not match")
    chunk_start = part.start and _find_next_member_comma(
        file, part.start, part.stop, part.quoted, part.before
    )
    if chunk_start is None:
        return part.start, {}
    chunk_end = _find_next_member_comma(
        file, part.stop, file.size(), part.ends_quoted, part.before + part.count
    )
    data = file.read_at((chunk_end or file.size()) - chunk_start, chunk_start)
    json_bytes = (b"{" + data[1:] if chunk_start else data) + (
        b"}" if chunk_end else b""
    )
    members = json.loads(json_bytes.decode(), parse_constant=_reject_json_constant)
    if not isinstance(members, dict) or (not members and (chunk_start or chunk_end)):
        raise ValueError("the piece is no list of members")
    return chunk_start, members


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"JSON has no {constant}")


def _read_range_members(
    file: pa.NativeFile, part: ByteRange
) -> Iterator[dict[str, pa.Array]]:
    """Yield the members of a byte range, or a single all-null row if the JSON is invalid."""
    try:
        chunk_start, members = _piece(file, part)
        # A lone surrogate is valid in JSON but cannot be encoded as UTF-8.
        keys = [key.encode(errors="replace") for key in members]
        columns = (
            range(chunk_start, chunk_start + len(keys)),
            keys,
            list(map(json.dumps, members.values())),
        )
    except (ValueError, RecursionError):
        columns = [None], [None], [None]
    yield dict(
        zip(
            ("pos", "key", "value"),
            map(pa.array, columns, (pa.int64(), pa.string(), pa.string())),
        )
    )
