"""Lines that repeat across a corpus, exactly or with a few edits.

Two lines within ``EDITS`` edits share at least one of ``EDITS + 1`` segments
unchanged. Every line posts its segments under its length; longer lines probe
these postings with their own substrings, only at the places where a segment
can have moved to. Pairs that meet are checked by a banded edit distance that
keeps one bit per diagonal. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.storage import stored

#: Edits by which lines of one class may differ.
EDITS = 2
#: Shorter lines are matched only exactly, as two edits make other words of them.
LEAST_CHARS = 20


#: A segment that more lines post is looked up together with a further one.
CROWD = 32
#: Segments looked up together at most. Lines that share so many have over two thirds of their text in common.
MOST_SEGMENTS = 3

#: Where a line posts its segments: characters that the other line is shorter, segment, and shift.
_POSTS = [(0, number, 0) for number in range(EDITS + 1)]
#: Where a line may hold a segment of one within reach that is as long or shorter.
_PROBES = [
    (shorter, number, shift)
    for shorter in range(EDITS + 1)
    for number in range(EDITS + 1)
    for shift in range(max(-number, shorter - EDITS + number), min(number, shorter + EDITS - number) + 1)
]


def _segments(lines: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """``id``, ``key`` and ``rest`` (the line without the segment) for each place of each line.

    ``lines`` has ``id``, ``line`` and ``found``, the key of the segments that
    were cut out of the line before.
    """
    parts = EDITS + 1
    each = F.explode(F.array(*(F.struct(*(F.lit(n).alias(name) for n, name in zip(place, ("shorter", "number", "shift")))) for place in places)))
    placed = lines.select("id", "line", "found", each.alias("place")).select("id", "line", "found", "place.*")
    length = F.char_length("line") - F.col("shorter")
    base, longer, after = F.floor(length / parts).cast("int"), F.pmod(length, F.lit(parts)), parts - F.col("number")
    start = F.col("number") * base + F.greatest(longer - after, F.lit(0)) + 1 + F.col("shift")
    size = base + (longer >= after).cast("int")
    rest = F.concat(F.substring("line", F.lit(1), start - 1), F.substring("line", start + size, F.char_length("line")))
    key = F.xxhash64("found", length, "number", F.substring("line", start, size))
    return placed.where(start >= 1).select("id", key.alias("key"), rest.alias("rest"))


def _meeting_lines(lines: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ids whose lines share a segment where edits within reach leave it.

    Of two lines that share a segment, what remains is again within reach and
    shares one. So where a crowd of lines shares a segment, they are compared
    only if they also share one of the remainder, and so on. No pair within
    reach is lost, and lines with just a phrase in common don't meet. Lines
    that are copies of each other but for a few words still do.
    """
    posting = probing = lines.select("id", "line", F.lit(0).cast("bigint").alias("found"))
    met = []
    for depth in range(1, MOST_SEGMENTS + 1):
        posts, probes = _segments(posting, _POSTS), _segments(probing, _PROBES)
        crowds = None
        if depth < MOST_SEGMENTS:
            crowds = stored(posts.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded-segments")
            crowds = None if crowds.isEmpty() else crowds
        alone = posts if crowds is None else posts.join(crowds, "key", "left_anti")
        both = alone.select("key", F.col("id").alias("a")).join(probes.select("key", F.col("id").alias("b")), "key")
        met.append(both.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        if crowds is None:
            break
        posting, probing = (
            stored(side.join(crowds, "key", "left_semi").select("id", F.col("rest").alias("line"), F.col("key").alias("found")), "crowded-lines")
            for side in (posts, probes)
        )
    return reduce(DataFrame.union, met).distinct()


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shared_start(a: Column, b: Column) -> Column:
    """How many characters two strings share from the start, by halving steps."""
    most = F.least(F.char_length(a), F.char_length(b))
    steps = F.transform(F.sequence(F.length(F.bin(most)) - 1, F.lit(0), F.lit(-1)), lambda bit: F.pow(F.lit(2), bit).cast("int"))

    def longer(shared: Column, step: Column) -> Column:
        same = F.substring(a, shared + 1, step) == F.substring(b, shared + 1, step)
        return shared + F.when((shared + step <= most) & same, step).otherwise(0)

    return F.aggregate(steps, F.lit(0), longer)


def _without_shared_start(pair: Column) -> Column:
    """Both strings reversed, after what they share at the start is cut off."""
    rest = lambda text, shared: F.reverse(F.substring(text, shared + 1, F.char_length(text)))
    return _bound(_shared_start(pair["a"], pair["b"]), lambda n: F.struct(rest(pair["a"], n).alias("a"), rest(pair["b"], n).alias("b")))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``edits``.

    What both share at their start and end can't change the distance and is cut
    off. The rest then begins and ends with an edit, so for up to two edits all
    that lies between must stand unchanged in the other string; most pairs end
    there, and the others are measured.
    """

    def measured(pair: Column) -> Column:
        near = F.abs(F.char_length(pair["a"]) - F.char_length(pair["b"])) <= edits
        if edits <= 2:
            near &= F.contains(pair["b"], F.substring(pair["a"], F.lit(2), F.greatest(F.char_length(pair["a"]) - 2, F.lit(0))))
        return F.when(near, _within_band(pair["a"], pair["b"], edits)).otherwise(False)

    cut = _bound(F.struct(a.alias("a"), b.alias("b")), lambda pair: _bound(_without_shared_start(pair), _without_shared_start))
    return _bound(cut, measured)


def _within_band(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance is at most ``edits``, by one bit per diagonal.

    For each number of errors, a bit says whether the part of ``a`` read so far
    can be turned into the part of ``b`` that ends on that diagonal. A
    character of ``a`` updates all diagonals of the band at once.
    """
    width = 2 * edits + 1
    band = (1 << width) - 1
    # Each character of a travels with those of b within the band, which are laid out once.
    second = F.split(b, "")
    beside = [F.concat(F.array_repeat(F.lit(None).cast("string"), max(0, -d)), F.slice(second, max(0, d) + 1, F.size(second))) for d in range(-edits, edits + 1)]
    chars = F.slice(F.arrays_zip(F.split(a, ""), *beside), 1, F.char_length(a))
    start = F.struct(*(F.lit(((1 << (e + 1)) - 1) << edits).alias(f"e{e}") for e in range(edits + 1)))

    def step(state: Column, char: Column) -> Column:
        same = F.lit(0)
        for bit in range(width):
            same = same + F.when(char[str(bit + 1)] == char["0"], 1 << bit).otherwise(0)
        rows: list[Column] = []
        for errors in range(edits + 1):
            row = state[f"e{errors}"].bitwiseAND(same)
            if errors:
                old = state[f"e{errors - 1}"]
                row = row.bitwiseOR(old).bitwiseOR(F.shiftright(old, 1)).bitwiseOR(F.shiftleft(rows[-1], 1).bitwiseAND(F.lit(band)))
            rows.append(row)
        return F.struct(*(r.alias(f"e{e}") for e, r in enumerate(rows)))

    apart = F.char_length(b) - F.char_length(a) + edits
    reached = F.aggregate(chars, start, step, lambda state: state[f"e{edits}"])
    return F.when(apart.between(0, width - 1), F.getbit(reached, apart) == 1).otherwise(False)


def _occurrences(docs: DataFrame) -> DataFrame:
    split = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.where("line <> ''")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that has a copy or near copy elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Equal lines
    belong to one class. So do lines of ``LEAST_CHARS`` or more characters when
    edits of at most ``EDITS`` characters at a time lead from one to the other.
    Empty lines only part the others and belong to none. Returns
    ``doc_id``, ``line_no`` (from 0), ``class_id`` and ``kept``, true for the
    first line of its class by document and place. Null texts and rows without
    an id have no lines; rows that share an id are one document.

    Equal lines are merged before the search, so a line that stands in a third
    of all documents counts once.
    """
    merged = _occurrences(docs).groupBy("line").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"))
    lines = stored(merged.select(F.xxhash64("line").alias("id"), "line", "copies", "first_doc"), "distinct-lines")
    texts = lines.select("id", "line")
    # Pairs are few beside the lines. Once stored, their size is known, and the texts need no shuffle to meet them.
    meeting = stored(_meeting_lines(lines.where(F.char_length("line") >= LEAST_CHARS)), "meeting-lines")
    pairs = meeting.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    near = pairs.where(within_edits(F.col("line_a"), F.col("line_b"), EDITS)).select("a", "b")
    named = connected_components(near).toDF("id", "component")
    classed = lines.select("id", "copies", "first_doc").join(named, "id", "left").withColumn("class_id", F.coalesce("component", "id"))
    whole = classed.groupBy("class_id").agg(F.sum("copies").alias("lines"), F.min("first_doc").alias("class_doc")).where("lines > 1")
    repeated = stored(classed.select("id", "class_id").join(whole, "class_id").select("id", "class_id", "class_doc"), "line-classes")
    found = _occurrences(docs).select("doc_id", "line_no", F.xxhash64("line").alias("id")).join(repeated, "id")
    first = F.min("line_no").over(Window.partitionBy("class_id", "doc_id"))
    return found.select("doc_id", "line_no", "class_id", ((F.col("doc_id") == F.col("class_doc")) & (F.col("line_no") == first)).alias("kept"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one line left of each class."""
    gone = repeated_lines(docs).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")).withColumnRenamed("doc_id", "_doc")
    joined = docs.join(gone, docs["doc_id"] == F.col("_doc"), "left")
    left = F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains(F.coalesce("_gone", F.array().cast("array<int>")), n))
    return joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(*docs.columns)
