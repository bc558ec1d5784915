"""Fingerprints that tell versions of a document apart: invertible Bloom lookup tables.

Built from DataFrame functions only.  A document is the set of digests of its
paragraphs, the texts between line breaks.  Long paragraphs are cut further after
words whose hash meets a condition, and what is still long, as in scripts without
blanks, where the hash of the characters before a place does.  An edit thus changes
only the digests near it.  Each digest goes into one cell in
each of three parts of a table; a cell holds the number of its digests, their XOR
and the XOR of their checksums.

Subtracting one document's table from another's cancels what both contain.  A
cell left with a single digest reveals it, as its checksum fits; taking it out of
its other cells reveals more, until all differing digests are known.

The small table of the fingerprint holds few differences.  Where it cannot be
emptied, a larger one is used: the digests are dealt by a hash into sections, more
of them the more digests there are, and each section has small tables of its own.
Work thus grows with the digests, not with their square.  Sections stay where their
documents are, so only counts are shuffled.  A section that cannot be emptied is tried with more cells,
and the rare one that fails again is compared digest by digest.

The likeness of two documents is the share of their paragraphs, or pieces of long
ones, that they have in common.

Equal texts have equal fingerprints.  A NULL or empty text has no paragraphs;
two such documents are alike (1.0).  Documents follow each other by ``doc_id``,
those without one first, and by a hash of their text where ids repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.sources.tables import read_table

#: Cells in each of a fingerprint's three parts.
PART_CELLS = 8
_PARTS = 3
#: Paragraphs of more characters are cut into pieces.
LONG_PARAGRAPH = 200
#: Characters in a piece, on average.
PIECE_CHARS = 100
#: One word in so many ends a piece.
PIECE_WORDS = 16
#: Pieces of more characters are cut between any two characters.
LONG_PIECE = 1000
#: Characters that decide whether a piece ends after them.
_CUT_CHARS = 8
#: Digests of both documents in a section of a larger table, on average.
SECTION_DIGESTS = 3
#: Cells in each part of a section's table, at first and where that fails.
SECTION_CELLS = (4, 16)


def _word_pieces(paragraph: Column) -> Column:
    """A paragraph's pieces, each but the last ending with a word that the hash picks."""
    ends = lambda word: F.pmod(F.xxhash64(word), F.lit(PIECE_WORDS)) == 0
    marked = F.transform(F.split(paragraph, " "), lambda word: F.when(ends(word), F.concat(word, F.lit("\n"))).otherwise(word))
    return F.split(F.array_join(marked, " "), "\n")


def _pieces(paragraph: Column) -> Column:
    """Digests of the pieces of a long text without fitting words."""
    length = F.char_length(paragraph)
    # Four bytes a character, so that any place is reached at once.
    part = lambda text, start, end: F.xxhash64(F.substring(text, start * 4 + 1, (end - start) * 4))
    ends = lambda text: F.filter(
        F.sequence(F.lit(_CUT_CHARS), length - 1), lambda at: F.pmod(part(text, at - _CUT_CHARS, at), F.lit(PIECE_CHARS)) == 0
    )
    between = lambda text, cuts: F.zip_with(
        F.concat(F.array(F.lit(0)), cuts), F.concat(cuts, F.array(length)), lambda start, end: part(text, start, end)
    )
    # Lists of one keep the encoded text and the cuts from being worked out again for every use.
    cut = lambda text: F.get(F.transform(F.array(ends(text)), lambda cuts: between(text, cuts)), F.lit(0))
    return F.get(F.transform(F.array(F.encode(paragraph, "UTF-32")), cut), F.lit(0))


def digests(text: str) -> Column:
    """Distinct digests of a text's paragraphs and of the pieces of long ones."""
    paragraphs = F.filter(F.split(text, "\n"), lambda x: x != "")
    words = lambda x: F.when(F.char_length(x) > LONG_PARAGRAPH, _word_pieces(x)).otherwise(F.array(x))
    pieces = F.filter(F.flatten(F.transform(paragraphs, words)), lambda x: x != "")
    own = lambda x: F.when(F.char_length(x) > LONG_PIECE, _pieces(x)).otherwise(F.array(F.xxhash64(x)))
    return F.array_distinct(F.flatten(F.transform(pieces, own)))


def _check(digest: Column) -> Column:
    return F.hash(digest).cast("long")


def _cells(digest: Column, cells: Column) -> list[Column]:
    """The digest's cell in each part."""
    return [(F.pmod(F.xxhash64(digest, F.lit(part)), cells) + cells * part).cast("int") for part in range(_PARTS)]


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), digest.alias("digest"), check.alias("check"))


def _toggle(table: Column, digest: Column, sign: Column, cells: Column) -> Column:
    """The table with one digest added or, with ``sign`` -1, taken out."""
    change = lambda c: _cell(c["n"] + sign, c["digest"].bitwiseXOR(digest), c["check"].bitwiseXOR(_check(digest)))
    toggled = lambda own: F.transform(table, lambda c, at: F.when(F.array_contains(own, at), change(c)).otherwise(c))
    # A list of one keeps the digest's cells from being worked out again for every cell.
    return F.get(F.transform(F.array(F.array(*_cells(digest, cells))), toggled), F.lit(0))


def _empty(cells: Column) -> Column:
    return F.array_repeat(_cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long")), (cells * _PARTS).cast("int"))


def lookup_table(values: str, cells: Column) -> Column:
    """The table of an array of digests."""
    return F.aggregate(values, _empty(cells), lambda table, digest: _toggle(table, digest, F.lit(1), cells))


def difference(a: Column, b: Column, cells: Column) -> Column:
    """How many digests differ between two tables, found by peeling; NULL where they cannot be told."""
    left = F.zip_with(
        a, b, lambda x, y: _cell(x["n"] - y["n"], x["digest"].bitwiseXOR(y["digest"]), x["check"].bitwiseXOR(y["check"]))
    )
    state = lambda table, found, stuck: F.struct(table.alias("table"), found.alias("found"), stuck.alias("stuck"))
    single = lambda c: (F.abs(c["n"]) == 1) & (_check(c["digest"]) == c["check"])

    def peel(now: Column, _: Column) -> Column:
        one = F.get(F.filter(now["table"], single), F.lit(0))
        # The cell is passed through a list of one, so that it is looked up once.
        taken = F.transform(
            F.array(one),
            lambda c: F.when(c.isNull(), state(now["table"], now["found"], F.lit(True))).otherwise(
                state(_toggle(now["table"], c["digest"], -c["n"], cells), now["found"] + 1, F.lit(False))
            ),
        )
        return F.when(now["stuck"], now).otherwise(F.get(taken, F.lit(0)))

    # Each digest found empties a cell for good, so there are no more of them than cells.
    end = F.aggregate(F.sequence(F.lit(1), cells * _PARTS), state(left, F.lit(0), F.lit(False)), peel)
    whole = F.transform(F.array(end), lambda e: F.when(~F.exists(e["table"], lambda c: (c["n"] != 0) | (c["digest"] != 0)), e["found"]))
    return F.get(whole, F.lit(0))


def _sections(a: str, b: str) -> Column:
    """Two arrays' digests, dealt by a hash into lists; each digest tells whether it is of the first array."""
    number = F.ceil((F.size(a) + F.size(b)) / SECTION_DIGESTS)
    section = lambda x: F.pmod(F.xxhash64(x, F.lit(_PARTS)), number).alias("section")
    signed = lambda values, first: F.transform(values, lambda x: F.struct(section(x), x.alias("digest"), F.lit(first).alias("first")))
    own = lambda rows, at: F.get(rows, at)["section"]
    starts = lambda rows: F.filter(
        F.sequence(F.lit(0), F.size(rows) - 1), lambda at: (at == 0) | (own(rows, at) != own(rows, at - 1))
    )
    between = lambda rows, cuts: F.zip_with(
        cuts, F.concat(F.slice(cuts, 2, F.size(cuts)), F.array(F.size(rows))), lambda start, end: F.slice(rows, start + 1, end - start)
    )
    # Lists of one keep the sorted digests and the cuts from being worked out again for every use.
    cut = lambda rows: F.get(F.transform(F.array(starts(rows)), lambda cuts: between(rows, cuts)), F.lit(0))
    return F.get(F.transform(F.array(F.array_sort(F.concat(signed(a, True), signed(b, False)))), cut), F.lit(0))


def sectioned_differences(pairs: DataFrame) -> DataFrame:
    """``(pair, differing)`` from ``(pair, a, b)``: how many digests differ between two arrays, by larger tables."""
    dealt = pairs.where(F.size("a") + F.size("b") > 0).select("pair", F.explode(_sections("a", "b")).alias("section"))
    side = lambda first: F.transform(F.filter("section", lambda x: x["first"] == first), lambda x: x["digest"])
    split = dealt.select("pair", side(True).alias("a"), side(False).alias("b"))
    tries = [difference(lookup_table("a", F.lit(n)), lookup_table("b", F.lit(n)), F.lit(n)) for n in SECTION_CELLS]
    exact = F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a"))
    return split.select("pair", F.coalesce(*tries, exact).alias("n")).groupBy("pair").agg(F.sum("n").alias("differing"))


def table_text(table: str) -> Column:
    """A table as text: the cells in use, in order."""
    cells = F.transform(table, lambda c, at: F.when(c["n"] != 0, F.concat_ws(":", at, c["n"], F.hex(c["digest"]), F.hex(c["check"]))))
    return F.array_join(cells, ",")


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id, text, next_text`` and the digests ``own`` and ``following`` of both; the first follows the last.

    Ids are dealt into ranges; the first document of each range is also sent to
    the end of the range before it.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({int(x) for x in docs.approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts)})
    part = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda x: x <= F.col("key")))
    docs = docs.withColumn("part", part)
    # One row for each range.
    heads = [(r.part, r.key) for r in docs.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()]
    before = {key: heads[k - 1][0] for k, (_, key) in enumerate(heads)}
    ghost = F.lit(None).cast("int")
    if before:
        ghost = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("key")]
    places = F.filter(F.array(F.struct(F.col("part"), F.lit(False).alias("ghost")), F.struct(ghost.alias("part"), F.lit(True).alias("ghost"))),
                      lambda x: x["part"].isNotNull())
    placed = docs.select("doc_id", "text", "key", digests("text").alias("own"), F.explode(places).alias("place"))
    order = Window.partitionBy("place.part").orderBy("place.ghost", "key", F.xxhash64("text"))
    following = {"next_text": F.lead("text").over(order), "following": F.lead("own").over(order)}
    return placed.withColumns(following).where("NOT place.ghost").select("doc_id", "text", "next_text", "own", "following")


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its ``edited`` version, and the likeness to that and to the next document."""
    small = F.lit(PART_CELLS)
    found = documents.withColumn("other", digests("edited"))
    found = found.withColumns({f"{name}_table": lookup_table(name, small) for name in ("own", "other", "following")})
    # Stored, so that rows keep their numbers.
    found = stored(
        found.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.char_length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            table_text("own_table").alias("fingerprint"),
            table_text("other_table").alias("edited_fingerprint"),
            "own",
            "other",
            "following",
            difference(F.col("own_table"), F.col("other_table"), small).alias("from_edited"),
            difference(F.col("own_table"), F.col("following_table"), small).alias("from_next"),
        ),
        "fingerprints",
    )
    pair = lambda other, known: F.when(F.col(known).isNull(), F.struct(F.lit(known).alias("name"), F.col(other).alias("b")))
    open_pairs = F.explode(F.array_compact(F.array(pair("other", "from_edited"), pair("following", "from_next"))))
    pairs = found.select("row", F.col("own").alias("a"), open_pairs.alias("other"))
    larger = sectioned_differences(pairs.select(F.struct("row", "other.name").alias("pair"), "a", "other.b"))
    named = lambda name: F.max(F.when(F.col("pair.name") == name, F.col("differing"))).alias(f"larger_{name}")
    larger = larger.groupBy(F.col("pair.row").alias("row")).agg(named("from_edited"), named("from_next"))

    # Joined without the digests, of which only the numbers are still needed.
    sizes = {f"n_{name}": F.size(name) for name in ("own", "other", "following")}
    found = found.withColumns(sizes).drop("own", "other", "following")

    def likeness(other: str, name: str) -> Column:
        total, differing = F.col("n_own") + F.col(f"n_{other}"), F.coalesce(name, f"larger_{name}")
        return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))

    return found.join(larger, "row", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("other", "from_edited").alias("near_edited"),
        likeness("following", "from_next").alias("near_next"),
    )


def document_versions(spark, data_dir: str) -> DataFrame:
    """Each document against a version whose last quarter comes from the next document."""
    docs = with_next_text(read_table(spark, data_dir, "documents"))
    cut = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - cut), F.substring("next_text", F.lit(1), cut))
    return compare_versions(docs.withColumn("edited", edited))
