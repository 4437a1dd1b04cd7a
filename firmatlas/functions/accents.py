"""Unicode canonical decomposition (NFD) using built-in functions, since Spark has no native support for it."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIACRITIC_RANGE = range(0x300, 0x370)

# Latin letters, diacritics and punctuation. Each maps to at most one character once diacritics are removed.
_LATIN_RANGES = (range(0x370), range(0x1E00, 0x1F00), range(0x2000, 0x2070))

# A Hangul syllable's code point is computed from its leading consonant, vowel and optional trailing consonant.
_HANGUL_SYLLABLE_RANGE = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TRAILS = range(0x11A8, 0x11C3)


def without_accents(text: Column) -> Column:
    """Normalize text to NFD and remove U+0300 to U+036F. Latin text takes a fast path with a single ``translate``."""
    diacritic_class = _build_character_class(_DIACRITIC_RANGE)
    latin_class = _build_character_class(*_LATIN_RANGES)
    fallback = F.regexp_replace(
        _sort_combining_marks(_decompose(text)), f"[{diacritic_class}]", ""
    )
    return F.when(text.rlike(f"[^{latin_class}]"), fallback).otherwise(
        F.translate(text, *_build_latin_translation_table())
    )


def _build_character_class(*blocks: range) -> str:
    return "".join(rf"\x{{{block[0]:X}}}-\x{{{block[-1]:X}}}" for block in blocks)


@cache
def _build_latin_translation_table() -> tuple[str, str]:
    """Build the arguments for ``translate``. Characters with no replacement come last so that they are deleted."""
    base_by_char = {}
    for char in (
        chr(code)
        for block in _LATIN_RANGES
        for code in block
        if code not in _DIACRITIC_RANGE
    ):
        if (base := unicodedata.normalize("NFD", char)[0]) != char:
            base_by_char[char] = base
    return "".join([*base_by_char, *map(chr, _DIACRITIC_RANGE)]), "".join(
        base_by_char.values()
    )


@cache
def _build_decomposition_map() -> dict[str, str]:
    decomposable_chars = filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    )
    return {
        char: decomposed
        for char in decomposable_chars
        if (decomposed := unicodedata.normalize("NFD", char)) != char
    }


@cache
def _get_combining_marks() -> str:
    return "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))


def _decompose(text: Column) -> Column:
    decompositions = _build_decomposition_map()
    trail_count = len(_TRAILS) + 1

    def get_jamo(jamo_range: range, index: Column) -> Column:
        return F.get(
            F.split(F.lit("".join(map(chr, jamo_range))), ""), index.cast("int")
        )

    def decompose_char(char: Column) -> Column:
        syllable_index = F.ascii(char) - _HANGUL_SYLLABLE_RANGE[0]
        hangul = F.concat_ws(
            "",
            get_jamo(_LEADS, syllable_index / (trail_count * len(_VOWELS))),
            get_jamo(_VOWELS, syllable_index / trail_count % len(_VOWELS)),
            get_jamo(_TRAILS, syllable_index % trail_count - 1),
        )
        mapped = F.get(
            F.split(F.lit("|".join(decompositions.values())), "[|]"),
            F.instr(F.lit("".join(decompositions)), char) - 1,
        )
        return F.when(
            syllable_index.between(0, len(_HANGUL_SYLLABLE_RANGE) - 1), hangul
        ).otherwise(F.coalesce(mapped, char))

    return F.array_join(F.transform(F.split(text, ""), decompose_char), "")


def _sort_combining_marks(text: Column) -> Column:
    """Stable-sort each run of combining marks by canonical combining class."""
    marks = _get_combining_marks()
    combining_classes = "".join(chr(unicodedata.combining(mark)) for mark in marks)

    def with_sort_key(mark: Column, position: Column) -> Column:
        return F.struct(
            F.translate(mark, marks, combining_classes).alias("class"),
            position.alias("at"),
            mark.alias("mark"),
        )

    runs = F.regexp_extract_all(text, F.lit(f"(?s)[{marks}]+|."), 0)
    sorted_runs = F.transform(
        runs,
        lambda run: F.sort_array(F.transform(F.split(run, ""), with_sort_key))["mark"],
    )
    return F.array_join(F.flatten(sorted_runs), "")
