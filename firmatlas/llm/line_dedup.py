"""Remove lines that nearly repeat an earlier line, by a join of deletion variants (FastSS; Bocek et al., 2007).

Two lines are within k edits exactly if deleting characters at the same k holes, at most one per hole, leaves the same
variant of both. A key hashes a variant with its holes, so all lines of a key are near each other, and each only has to
be verified against the earliest.

A line has as many variants as characters, and nearly all match nothing. Holes therefore start wide: a key leaves out
a whole stretch and stands for all variants with their hole in it. Only keys that different lines share are narrowed,
round by round, down to single variants. No match is lost, and only built-in functions are used.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.frames import (
    join_results,
    document_key,
    as_string_column,
    remove_lines_by_index,
)
from firmatlas.llm.workspace import Workspace
from firmatlas.operators.joins import lookup

MAX_EDITS = 1

# About how many narrower keys replace a shared one in a round.
FAN_OUT = 32


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Cut from ``text`` every line within ``max_edits`` character edits of an earlier one, in any document.

    Lines end at \\n, are ordered by ``doc_id`` and number, and are all judged on the input. Blank lines take no part
    and stay. Added are ``n_lines`` (those not blank), ``n_removed`` and ``removed_lines``, numbered from 0.

    A null text stays null and has no lines. Repeated rows are one document. A null id comes after all others, and
    different texts with one id are ordered by their hash. Lines may have any length. An empty table stays empty.
    """
    if max_edits < 0:
        raise ValueError("the edit bound cannot be negative")
    keyed = docs.select(document_key().alias("key"), as_string_column().alias("text"))
    lines = _explode_lines(keyed)
    with Workspace(docs.sparkSession) as space:
        places = space.table(lines.drop("line"))
        kept = space.table(places.groupBy("line_id").agg(F.min("place").alias("place")))
        if max_edits:
            suspected = space.table(
                lookup(kept, _find_candidate_lines(lines, max_edits), "line_id", "semi")
            )
            suspects = space.table(_fetch_line_text(suspected, keyed))
            kept = lookup(
                kept,
                _find_near_duplicate_lines(suspects, max_edits, space),
                "line_id",
                "anti",
            )
        dropped = places.join(kept, "place", "anti").select("place.*")
        removed = space.result(
            dropped.groupBy("key").agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            )
        )

    def cut(found: Column) -> dict[str, Column]:
        numbers = F.coalesce(found["numbers"], F.array().cast("array<int>"))
        filled = F.filter(
            F.split(F.coalesce(as_string_column(), F.lit("")), "\n"), _is_non_blank
        )
        return {
            "text": remove_lines_by_index(as_string_column(), numbers),
            "n_lines": F.size(filled).cast("bigint"),
            "n_removed": F.size(numbers).cast("bigint"),
            "removed_lines": numbers,
        }

    return join_results(docs, document_key(), removed, cut)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _explode_lines(keyed: DataFrame) -> DataFrame:
    """Each line with its ``place`` in the corpus and ``line_id``, 128 bits that equal lines share."""
    line = F.col("line")
    line_id = F.struct(
        F.xxhash64(line).alias("high"),
        F.xxhash64(F.octet_length(line), line).alias("low"),
    )
    split = keyed.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).where(_is_non_blank(line))
    return split.select(
        line_id.alias("line_id"), F.struct("key", "number").alias("place"), line
    )


def _fetch_line_text(places: DataFrame, keyed: DataFrame) -> DataFrame:
    wanted = places.groupBy("place.key").agg(
        F.collect_list(F.struct("line_id", "place")).alias("wanted")
    )

    def fetch(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda one: one.withField("line", lines[one["place"]["number"]])
        )

    fetched = F.transform(F.array(F.split("text", "\n")), fetch)[0]
    # The wanted lines grow with the corpus, so they are never broadcast; hashing them spares sorting the texts.
    return (
        lookup(keyed, wanted.hint("shuffle_hash"), "key", "inner")
        .select(F.inline(fetched))
        .distinct()
    )


def _find_candidate_lines(lines: DataFrame, holes: int) -> DataFrame:
    """The ``line_id`` of every line that shares one of its widest keys with a different line."""
    widest = _refine_variants(
        _generate_deletion_variants(lines, holes), holes, parts=holes + 1
    )
    return _filter_shared_variants(
        widest.select("line_id", _variant_key(holes))
    ).select("line_id")


def _find_near_duplicate_lines(
    suspects: DataFrame, holes: int, space: Workspace
) -> DataFrame:
    """The ``line_id`` of the suspects that are within ``holes`` edits of an earlier one."""
    variants = _generate_deletion_variants(suspects, holes)
    wide = True
    still_wide = F.count_if(
        sum(F.col(f"to{hole}") - F.col(f"from{hole}") for hole in range(holes)) > 0
    )
    while wide:
        narrower = _refine_variants(
            variants, holes, parts=max(holes + 1, round(FAN_OUT ** (1 / holes)))
        )
        keys = narrower.select("*", _variant_key(holes)).drop("line", "place")
        shared, measured = space.measured_table(
            _filter_shared_variants(keys), wide=still_wide
        )
        variants = shared.drop("variant").join(suspects, "line_id")
        wide = measured["wide"]

    # Outside the holes two lines of a key must be equal, which leaves little for the edit distance to compare.
    members = shared.join(suspects.drop("line"), "line_id")
    earliest = members.groupBy("variant").agg(
        F.min_by("line_id", "place").alias("other_id")
    )
    later = lookup(members, earliest, "variant", "inner").where("line_id != other_id")
    margins = F.struct(
        F.col("from0").alias("head"),
        (F.col("length") - F.col(f"to{holes - 1}")).alias("tail"),
    )
    pairs = later.groupBy("line_id", "other_id").agg(F.min(margins).alias("margins"))
    others = suspects.select(
        F.col("line_id").alias("other_id"), F.col("line").alias("other")
    )
    (head, middle, tail), (other_head, other_middle, other_tail) = map(
        _split_at_margins, ("line", "other")
    )
    near = (
        (head == other_head)
        & (tail == other_tail)
        & (F.levenshtein(middle, other_middle, holes) >= 0)
    )
    return (
        pairs.join(suspects, "line_id")
        .join(others, "other_id")
        .where(near)
        .select("line_id")
    )


def _split_at_margins(line: str) -> tuple[Column, Column, Column]:
    head = F.col("margins.head")
    tail = F.col("margins.tail")
    return (
        F.left(line, head),
        F.substring(line, head + 1, F.length(line) - head - tail),
        F.right(line, tail),
    )


def _generate_deletion_variants(lines: DataFrame, holes: int) -> DataFrame:
    """One row for each choice of the holes that delete a character, standing for all variants with that choice.

    ``length`` is the variants' length. Hole n lies after between ``from{n}`` and ``to{n}`` of their characters.
    """
    names = [f"deletes{hole}" for hole in range(holes)]
    choices = F.array(
        *(F.struct(*map(F.lit, choice)) for choice in product((0, 1), repeat=holes))
    )
    chosen = lines.withColumn("length", F.length("line")).select(
        "*", F.inline(choices).alias(*names)
    )
    variants = chosen.withColumn(
        "length", F.col("length") - sum(map(F.col, names))
    ).where("length >= 0")
    for hole in range(holes):
        variants = variants.withColumns(
            {f"from{hole}": F.lit(0), f"to{hole}": F.col("length")}
        )
    return variants


def _refine_variants(variants: DataFrame, holes: int, parts: int) -> DataFrame:
    """Cut each hole's range into parts, and make a row for every choice of parts that keeps the holes in order."""
    for hole in range(holes):
        start = F.col(f"from{hole}")
        stop = F.col(f"to{hole}")
        stepped = variants.withColumn(
            "step", F.ceil((stop - start + 1) / parts).cast("int")
        )
        cut = stepped.withColumn(
            f"from{hole}", F.explode(F.sequence(start, stop, "step"))
        )
        variants = cut.withColumn(
            f"to{hole}", F.least(stop, start + F.col("step") - 1)
        ).drop("step")
        if hole:
            variants = variants.where(start >= F.col(f"from{hole - 1}"))
    return variants


def _variant_key(holes: int) -> Column:
    """A hash of where the holes may lie and of all characters that are certainly outside them."""
    known = [F.col("length")]
    passed = F.lit(0)
    deleted = F.lit(0)
    for hole in range(holes):
        start = F.col(f"from{hole}")
        known += [start, F.substring("line", passed + deleted + 1, start - passed)]
        passed = F.col(f"to{hole}")
        deleted = deleted + F.col(f"deletes{hole}")
    return F.xxhash64(*known, F.substr("line", passed + deleted + 1)).alias("variant")


def _filter_shared_variants(keys: DataFrame) -> DataFrame:
    """The rows whose ``variant`` comes from more than one line."""
    halves = [
        F.min(f"line_id.{half}") != F.max(f"line_id.{half}") for half in ("high", "low")
    ]
    common = (
        keys.groupBy("variant")
        .agg((halves[0] | halves[1]).alias("common"))
        .where("common")
    )
    return lookup(keys, common, "variant", "semi")
