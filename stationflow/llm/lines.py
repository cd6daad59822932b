"""Remove lines that repeat an earlier line, exactly or nearly, by a deletion-neighbourhood join.

A variant of a line has one character deleted, or none, and remembers where. Two lines are within
one edit exactly when they share a variant. So all lines of a variant are near one another, and each
only has to be compared with the earliest: no pairs are formed.

A corpus has twice as many variants as characters, and nearly all belong to one line. They are
therefore reached from coarse to fine. Lines that agree once a character is deleted also agree once
the stretch around it is, so first each half is deleted, then shorter stretches of the halves that
matched, and then single characters. No shared variant is missed.

Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    get,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log2,
    posexplode,
    right,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationflow.llm.corpus import WHITESPACE_PATTERN, staged, select_texts
from stationflow.operators.joins import lookup_join

_DIGEST_COLUMNS = ["digest", "other_digest"]
_PAIR_COLUMNS = ["line", "original"]


def remove_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Drop each line within `max_edits` of an earlier line anywhere in the corpus.

    An edit inserts, deletes or replaces a character. Earlier means in a smaller `doc_id`, or
    further up in the same text. Lines end at a line feed and are judged on the input, so a removed
    line can still remove a later one. Each edit beyond the first multiplies the work by twice the
    length of a line, which suits short lines only.

    Returns per document `doc_id`, the remaining `text`, `n_lines` before the cut and `n_removed`.

    Blank lines are layout and always stay. A null or empty text has no lines and comes back empty.
    Rows without an id are left out, rows that share one count once with their greatest text, and
    other columns are ignored. An empty table gives no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    texts = select_texts(documents)
    place = struct("doc_id", "line_no").alias("place")
    lines = texts.select("doc_id", posexplode(_split_lines()).alias("line_no", "line"))
    hashed = staged(
        lines.filter(~col("line").rlike(rf"\A{WHITESPACE_PATTERN}*\z")).select(
            place,
            xxhash64("line").alias("digest"),
            xxhash64(lit(1), "line").alias("other_digest"),
            _half_deletion_keys(_deletion_variants(max_edits - 1)).alias("halves"),
        )
    )
    distinct = staged(
        hashed.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("place").alias("earliest"),
            count("*").alias("copies"),
            first("halves").alias("halves"),
        )
    )
    copied = distinct.filter("copies > 1").select(*_DIGEST_COLUMNS, "earliest")
    removed = (
        lookup_join(hashed, copied, _DIGEST_COLUMNS)
        .filter("place > earliest")
        .select("place")
    )
    if max_edits:
        halves = distinct.select(
            col("earliest").alias("place"), explode("halves").alias("key")
        )
        suspects = staged(
            _with_line_text(
                staged(_keep_duplicate_keys(halves).select("place").distinct()), texts
            )
        )
        removed = removed.union(_find_near_duplicate_lines(suspects, max_edits))
    return _drop_lines(texts, staged(_collect_line_numbers(removed)))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _evaluate_once(value: Column) -> Column:
    """Compute `value` here: the optimizer does not copy a generator into later expressions."""
    return explode(array(value))


def _collect_line_numbers(places: DataFrame) -> DataFrame:
    """Gather places into `line_nos`, of which a document has no more than it has lines."""
    return places.groupBy("place.doc_id").agg(
        collect_set("place.line_no").alias("line_nos")
    )


def _merge_join_line_numbers(
    texts: DataFrame, line_nos: DataFrame, how: str
) -> DataFrame:
    """Join by sorting. Line numbers grow with the corpus, yet compress enough to look small."""
    return texts.join(line_nos.hint("merge"), "doc_id", how)


def _with_line_text(places: DataFrame, texts: DataFrame) -> DataFrame:
    wanted = _merge_join_line_numbers(texts, _collect_line_numbers(places), "inner")
    split = wanted.select(
        "doc_id", "line_nos", _evaluate_once(_split_lines()).alias("lines")
    )
    chosen = transform("line_nos", lambda number: struct(number, get("lines", number)))
    found = split.select("doc_id", inline(chosen)).toDF("doc_id", "line_no", "line")
    return found.select(struct("doc_id", "line_no").alias("place"), "line")


def _drop_lines(texts: DataFrame, removed: DataFrame) -> DataFrame:
    rows = _merge_join_line_numbers(texts, removed, "left").select(
        "doc_id",
        _evaluate_once(_split_lines()).alias("lines"),
        coalesce("line_nos", array()).alias("line_nos"),
        (col("text") == "").alias("empty"),
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "line_nos")
    return rows.select(
        "doc_id",
        array_join(transform(kept, lambda number: get("lines", number)), "\n").alias(
            "text"
        ),
        when(col("empty"), 0).otherwise(size("lines")).cast("bigint").alias("n_lines"),
        size("line_nos").cast("bigint").alias("n_removed"),
    )


def _deletion_variants(edits: int) -> Column:
    """The variants of `line` for all edits but the last; a line feed marks each deletion."""

    def once_more(text: Column) -> Column:
        def variant(choice: Column) -> Column:
            at = shiftright(choice, 1)
            return concat(left(text, at), lit("\n"), substr(text, at + 1 + choice % 2))

        return transform(sequence(lit(0), 2 * F.length(text)), variant)

    variants = array("line")
    for _ in range(edits):
        variants = array_distinct(flatten(transform(variants, once_more)))
    return variants


def _ceil_half(slots: Column) -> Column:
    return shiftright(slots + 1, 1)


def _delete_span(
    context: Column, text: Column, slots: Column, start: Column, width: Column
) -> Column:
    """Delete `width` slots from `start` on: a `key` for what is left, and the deleted `stretch`.

    `text` is laid over as many `slots` as the longer line of a pair has. The shorter line fills one
    fewer, so what lies before the stretch counts from the left and what follows from the right.
    """
    width = least(width, slots - start)
    after = slots - start - width
    key = xxhash64(context, slots, start, left(text, start), right(text, after))
    stretch = substr(text, start + 1, F.length(text) - start - after)
    return struct(key.alias("key"), stretch.alias("stretch"), width.alias("slots"))


def _half_deletion_keys(variants: Column) -> Column:
    """The keys for deleting either half, as the longer and as the shorter line of a pair."""

    def keys(text: Column, length: Column) -> Column:
        deletions = (
            _delete_span(lit(0), text, slots, start, _ceil_half(slots))
            for slots in (length, length + 1)
            for start in (lit(0), _ceil_half(slots))
        )
        return array(*(deletion["key"] for deletion in deletions))

    return flatten(zip_with(variants, transform(variants, lambda v: F.length(v)), keys))


def _expand_deletions(rows: DataFrame, width: Column) -> DataFrame:
    """Delete from each row's stretch every part of `width` slots in turn."""
    start = explode(sequence(lit(0), col("slots") - 1, width))
    parts = rows.select("*", width.alias("width"), start.alias("start"))
    deletion = _delete_span(*map(col, ("key", "stretch", "slots", "start", "width")))
    return parts.select("place", deletion.alias("deletion")).select(
        "place", "deletion.*"
    )


def _keep_duplicate_keys(rows: DataFrame) -> DataFrame:
    """The rows whose `key` another row has too."""
    keys = rows.groupBy("key").count().filter("count > 1").select("key")
    return lookup_join(rows, keys, ["key"], "left_semi")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """The places of the distinct `lines` that are within `max_edits` of an earlier one."""
    length = F.length("stretch")
    slots = col("slots")
    rows = lines.select(
        "place", explode(_deletion_variants(max_edits - 1)).alias("stretch")
    )
    rows = rows.select(
        "*", lit(0).alias("key"), explode(array(length, length + 1)).alias("slots")
    )
    for width in (_ceil_half(slots), ceil(sqrt(slots)).cast("int")):
        rows = _keep_duplicate_keys(staged(_expand_deletions(rows, width)))
    variants = staged(_expand_deletions(rows, lit(1)).select("key", "place"))

    groups = variants.groupBy("key").agg(
        F.min("place").alias("earliest"), count("*").alias("n")
    )
    matches = lookup_join(variants, groups.filter("n > 1"), ["key"]).filter(
        "place > earliest"
    )
    later = matches.select("place", "earliest").distinct().join(lines, "place")
    pairs = lookup_join(later, lines.toDF("earliest", "original"), ["earliest"])
    for side, other_side in ((left, right), (right, left)):
        pairs = _strip_common_affix(pairs, side, other_side)
    return pairs.filter(levenshtein("line", "original", max_edits) >= 0).select("place")


def _strip_common_affix(
    pairs: DataFrame, side: Callable, other_side: Callable
) -> DataFrame:
    """Cut off what `line` and `original` share at one end, found by bisection.

    That leaves their distance as it is, and spares `levenshtein` the square of a line's length.
    """
    shorter = least(F.length("line"), F.length("original"))

    def extend(known: Column, step: Column) -> Column:
        tried = known + step
        agree = (step <= shorter - known) & (
            side("line", tried) == side("original", tried)
        )
        return when(agree, tried).otherwise(known)

    bits = sequence(log2(shorter + 1).cast("int"), lit(0))
    common = aggregate(
        transform(bits, lambda bit: F.pow(2, bit).cast("int")), lit(0), extend
    )
    measured = pairs.withColumn("common", _evaluate_once(common))
    rests = {
        name: other_side(name, F.length(name) - col("common")) for name in _PAIR_COLUMNS
    }
    return measured.withColumns(rests).drop("common")
