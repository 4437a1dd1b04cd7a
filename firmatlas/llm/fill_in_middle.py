"""Fill-in-the-middle (FIM): move a random span of each text to its end to train infilling (Bavarian et al., 2022).

The transform operates on seekable frames. Cumulative counts locate the two frames that contain the split points, and
only those are sent to Python, decompressed and split. Spark reorders the other frames without decompressing them. A
corpus can therefore be packed and stored once, then re-split with a different seed for each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.frames import add_arrow_columns, as_string_column, temp_column_name
from firmatlas.llm.seekable_text import (
    FRAME_BYTES,
    create_compressor,
    count_chars,
    pack_frames,
    unit_byte_offsets,
)
from firmatlas.llm.words import as_bytes

# The sentinel token that precedes each part, in original text order, and the order of the parts in each FIM format.
SENTINELS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
PLAIN_FORMAT = "plain"

_PIECES_SCHEMA = "struct<head binary, after_head binary, before_tail binary, tail binary, start_chars long, stop_chars long>"


@dataclass(frozen=True)
class FimSamplingConfig:
    """The percentage of texts to transform, the percentage of those that use SPM format, and the sampling seed."""

    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42


def fill_in_middle(
    docs_df: DataFrame,
    config: FimSamplingConfig = FimSamplingConfig(),
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Run ``pack_documents`` and ``apply_fim_transform`` in one pass without a shuffle."""
    return apply_fim_transform(pack_documents(docs_df, frame_bytes), config)


def pack_documents(docs_df: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Add the ``pack_frames`` columns and ``has_sentinel``. ``apply_fim_transform`` needs these, but not ``text``."""
    has_sentinel = F.lit(False)
    for sentinel in SENTINELS.values():
        has_sentinel |= as_string_column().contains(sentinel)
    return pack_frames(docs_df, frame_bytes).withColumn(
        "has_sentinel", has_sentinel.eqNullSafe(True)
    )


def apply_fim_transform(
    packed_df: DataFrame, config: FimSamplingConfig = FimSamplingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the reordered frames as ``output``.

    The format and both split points are derived from the SHA-256 of the seed and ``doc_id``, so results are
    deterministic across duplicate rows and reruns. Splits fall on unit boundaries, and any part may be empty. A text
    stays 'plain', with null lengths, if it is not sampled, is null or empty, contains a sentinel or has a null id. Only
    two frames per text are decompressed, regardless of its length. Empty input returns no rows.
    """
    splits_col = temp_column_name()
    pieces_col = temp_column_name()
    start = F.col(splits_col)["start"]
    stop = F.col(splits_col)["stop"]
    sampled_df = _sample_split_points(packed_df, config, splits_col)
    boundary_frames = [
        F.get("frames", split_point["frame"]) for split_point in (start, stop)
    ]
    inputs = [
        *boundary_frames,
        start["units"],
        stop["units"],
        start["frame"] == stop["frame"],
    ]
    split_df = add_arrow_columns(
        sampled_df, inputs, _split_frames, f"{pieces_col} {_PIECES_SCHEMA}"
    )

    def get_piece(name: str) -> Column:
        return F.array_compact(F.array(F.col(pieces_col)[name]))

    def frames_between(after: Column, before: Column) -> Column:
        return F.slice("frames", after + 2, F.greatest(before - after - 1, F.lit(0)))

    parts = {
        "prefix": [frames_between(F.lit(-1), start["frame"]), get_piece("head")],
        "middle": [
            get_piece("after_head"),
            frames_between(start["frame"], stop["frame"]),
            get_piece("before_tail"),
        ],
        "suffix": [get_piece("tail"), frames_between(stop["frame"], F.size("frames"))],
    }
    tagged_parts = {
        part: F.concat(F.array(_sentinel_frame(part)), *frames)
        for part, frames in parts.items()
    }
    prefix_chars = start["chars"] + F.col(pieces_col)["start_chars"]
    output_cols = {
        "prefix_chars": prefix_chars,
        "middle_chars": stop["chars"] + F.col(pieces_col)["stop_chars"] - prefix_chars,
        "output": _select_by_format(
            {
                fim_format: F.concat(*map(tagged_parts.get, order))
                for fim_format, order in FIM_FORMATS.items()
            },
            "frames",
        ),
    }
    return split_df.withColumns(output_cols).drop(splits_col, pieces_col)


def restore_original_frames() -> Column:
    """Reconstruct the frames of the original text using only ``output`` and ``form``."""

    def restore_order(order: tuple[str, ...]) -> Column:
        boundaries = [
            *(F.array_position("output", _sentinel_frame(part)) for part in order),
            F.size("output") + 1,
        ]
        parts = {
            part: F.slice("output", start + 1, end - start - 1)
            for part, start, end in zip(order, boundaries, boundaries[1:])
        }
        return F.concat(*map(parts.get, SENTINELS))

    return _select_by_format(
        {fim_format: restore_order(order) for fim_format, order in FIM_FORMATS.items()},
        "output",
    )


def _sample_split_points(
    packed_df: DataFrame, config: FimSamplingConfig, output_col: str
) -> DataFrame:
    """Add ``n_units``, ``form`` and ``output_col``, which holds the middle's start and stop (null for plain texts)."""
    first_hash, second_hash, sample_hash, format_hash = (
        F.conv(F.substring(output_col, pos, 8), 16, 10).cast("bigint")
        for pos in (1, 9, 17, 25)
    )
    n_units = F.col("n_units")
    is_sampled = (
        (n_units > 0) & ~F.col("has_sentinel") & (sample_hash % 100 < config.percent)
    )
    fim_format = (
        F.when(is_sampled & (format_hash % 100 < config.suffix_first_percent), "spm")
        .when(is_sampled, "psm")
        .otherwise(PLAIN_FORMAT)
    )
    offsets = first_hash % (n_units + 1), second_hash % (n_units + 1)
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    hashed_df = packed_df.withColumns(
        {output_col: digest, "n_units": F.coalesce(F.array_max("units"), F.lit(0))}
    )
    sampled_df = hashed_df.withColumns(
        {
            "form": fim_format,
            output_col: F.array(F.least(*offsets), F.greatest(*offsets)),
        }
    )
    split_points = F.struct(
        _seek(F.col(output_col)[0]).alias("start"),
        _seek(F.col(output_col)[1]).alias("stop"),
    )
    return sampled_df.withColumn(
        output_col, F.when(F.col("form") != PLAIN_FORMAT, split_points)
    )


def _seek(unit_offset: Column) -> Column:
    """Resolve a unit offset to its ``frame``, the ``units`` into that frame, and the ``chars`` before that frame."""
    frame = F.size(
        F.filter("units", lambda cumulative_units: cumulative_units < unit_offset)
    )
    units_before, chars_before = (
        F.coalesce(F.get(counts_col, frame - 1), F.lit(0))
        for counts_col in ("units", "chars")
    )
    return F.struct(
        frame.alias("frame"),
        (unit_offset - units_before).alias("units"),
        chars_before.alias("chars"),
    )


def _split_frames(
    firsts: pa.Array, lasts: pa.Array, starts: pa.Array, stops: pa.Array, same: pa.Array
) -> list:
    """Split the frames containing each middle's start and stop, and recompress the pieces. Empty pieces are null."""
    compress = create_compressor().compress
    is_sampled = same.is_valid()
    decompressed = zip(
        _decompress_with_offsets(firsts.filter(is_sampled), starts.drop_null()),
        _decompress_with_offsets(lasts.filter(is_sampled), stops.drop_null()),
    )

    def split_next(is_same_frame: bool) -> tuple:
        (first, start), (last, stop) = next(decompressed)
        middle_pieces = (
            (first[start:stop], b"") if is_same_frame else (first[start:], last[:stop])
        )
        frames = (
            compress(piece) if piece else None
            for piece in (first[:start], *middle_pieces, last[stop:])
        )
        return *frames, count_chars(first[:start]), count_chars(last[:stop])

    return [
        [
            None if is_same_frame is None else split_next(is_same_frame)
            for is_same_frame in same.to_pylist()
        ]
    ]


def _decompress_with_offsets(
    frames: pa.Array, unit_offsets: pa.Array
) -> Iterator[tuple[bytes, int]]:
    """Decompress each frame and pair its text with the byte offset of the given unit offset."""
    texts = list(map(zstandard.ZstdDecompressor().decompress, as_bytes(frames)))
    return zip(
        texts,
        (
            byte_offsets[unit_offset]
            for byte_offsets, unit_offset in zip(
                unit_byte_offsets(texts), unit_offsets.to_pylist()
            )
        ),
    )


def _sentinel_frame(part: str) -> Column:
    """Return a part's sentinel as a standalone frame. It is too short to compress, so its bytes are deterministic."""
    return F.lit(create_compressor().compress(SENTINELS[part].encode()))


def _select_by_format(cols_by_format: dict[str, Column], plain_col: str) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("form") == fim_format, value)
            for fim_format, value in cols_by_format.items()
        ),
        plain_col,
    )
