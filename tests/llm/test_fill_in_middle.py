import hashlib
import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from firmatlas.llm.fill_in_middle import (
    FimSamplingConfig,
    fill_in_middle,
    pack_documents,
    apply_fim_transform,
    restore_original_frames,
)
from firmatlas.llm.seekable_text import add_digests, add_decompressed_texts
from firmatlas.sources.scratch import pin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import as_dicts

COLUMNS = (
    "doc_id",
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "example",
    "restored",
)


def reference_fim_row(
    doc_id: int | None, text: str | None, config: FimSamplingConfig
) -> tuple:
    text = text or ""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    first_split_hash, second_split_hash, sample_hash, form_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or sample_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, stop = sorted(
        split_hash % (len(units) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    example_by_form = {
        "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
    }
    form = "spm" if form_hash % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        example_by_form[form],
        text,
    )


def spelled(examples_df) -> list[dict]:
    return as_dicts(
        add_decompressed_texts(
            examples_df, example=F.col("output"), restored=restore_original_frames()
        )
    )


@pytest.mark.parametrize(
    ("frame_bytes", "draw"),
    [
        (1, FimSamplingConfig(100, 50, 7)),
        (20, FimSamplingConfig(100, 50)),
        (4_096, FimSamplingConfig()),
    ],
)
def test_examples_match_reference_and_restore_original_text(
    spark, tiny_buffers, frame_bytes, draw
):
    rng = random.Random(frame_bytes)
    fragments = [
        "a",
        "ñ",
        "😀",
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x1f",
        "<",
        "P>",
        "<M",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "has <S> in it", "x" * 9_000, "end \n"] * 8 + [
        random_text(rng, 20_000)
    ] * 3
    rows = [
        *enumerate(texts, -5),
        (None, "no id here"),
        (3, texts[8]),
        (3, "same id, other text"),
    ]
    actual = spelled(
        fill_in_middle(
            with_conflicting_columns(
                documents(spark, rows), "form", "frames", "output"
            ),
            draw,
            frame_bytes,
        )
    )
    expected = [reference_fim_row(*row, draw) for row in rows]
    assert sort_rows(tuple(map(row.get, COLUMNS)) for row in actual) == sort_rows(
        expected
    )
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}
    assert_conflicting_columns_preserved(actual)


def test_transforms_packed_corpus_without_text_column_and_rewrites_at_most_two_frames(
    spark,
):
    text = random_text(random.Random(1), 30_000)
    config = FimSamplingConfig(percent=100)
    packed_df = pin(
        pack_documents(documents(spark, [(doc_id, text) for doc_id in range(5)])).drop(
            "text"
        )
    )
    for row in as_dicts(
        add_digests(apply_fim_transform(packed_df, config), checksum=F.col("output"))
    ):
        assert (
            len(row["frames"]) > 40
            and len(set(row["frames"]) - set(row["output"])) <= 2
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            b"".join(row["output"]), read_across_frames=True
        )
        example = reference_fim_row(row["doc_id"], text, config)[5].encode()
        assert (stream.read(), row["checksum"]) == (
            example,
            hashlib.sha256(example).hexdigest(),
        )


def test_empty_input_returns_no_rows(spark):
    assert spelled(fill_in_middle(documents(spark, []))) == []
