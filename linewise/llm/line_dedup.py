"""Lines that repeat an earlier line, exactly or but for one word.

Lines within one word edit of each other (a word replaced, added or left out)
are found by segment partition:

* Each distinct line is cut into two halves, one more than the edits allowed.
  An edit leaves one half intact, so lines that match share a half at the
  corresponding place. Every line files its own halves under its length in
  words, and looks them up also as a line of one word less would be cut.
* Lines that share a half with another line are read again, and file the other
  half with each of its words left out in turn. Lines that match meet in one of
  these files, where each is paired with one line that all of them match: no link
  is lost, and the work grows with the number of lines, also when thousands of
  lines share a half.
* Each pair is verified by a banded bit-parallel edit distance over words.

Linked lines form classes, also through a chain of links. The earliest line of a
class stands, by document id and line number; all others repeat it. Lines of fewer
than ``MIN_NEAR_WORDS`` words only repeat equal lines. Missing and empty texts have
no lines, nor have rows without a document id; rows that repeat an id are one
document. Lines of any length are compared whole. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import bind, free_name, table
from linewise.llm.components import smallest_reachable
from linewise.operators.columns import with_computed_once
from linewise.session import materialize

#: Shorter lines are only compared for equal words: one word is a large part of them.
MIN_NEAR_WORDS = 10
#: Shorter lines stay when repeated lines are taken out of a text: headings and short answers repeat rightly.
MIN_REMOVED_WORDS = 5
#: Most lines whose places are sent to every executor (about 30 bytes each); above it both sides are shuffled.
MOST_SENT_PLACES = 1_000_000
NO_KEYS = "array<bigint>"


def banded_distance(a: Column, b: Column, most: int) -> Column:
    """Edit distance of two arrays if at most ``most``; any larger number otherwise.

    Only cells within ``most`` of the diagonal matter. The vertical differences
    of one column of that band are kept as two bit vectors, which a few logical
    operations carry on to the next column.
    """
    width = 2 * most + 1
    every, top = F.lit((1 << width) - 1).cast("bigint"), F.lit(1 << (width - 1)).cast("bigint")
    n, m = F.size(a), F.size(b)

    def shifted(x: Column) -> Column:
        return F.shiftright(x, 1)

    def column(acc: Column, j: Column) -> Column:
        # Bit i stands for word j - most + i of a, compared with word j of b.
        word = F.get(b, j)
        equal = F.lit(0).cast("bigint")
        for i in range(width):
            at = j + (i - most)
            same = (at >= 0) & F.coalesce(F.get(a, F.greatest(at, F.lit(0))) == word, F.lit(False))
            equal = equal.bitwiseOR(F.when(same, F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint")))

        def advance(x: Column) -> Column:
            up, down = acc["up"], acc["down"]
            diagonal = ((x.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(x).bitwiseOR(down).bitwiseAND(every)

            def finish(d: Column) -> Column:
                right = down.bitwiseOR(F.bitwise_not(d.bitwiseOR(up)).bitwiseAND(every))
                left = d.bitwiseAND(up)
                # Down the diagonal until the band leaves a, then along its last word.
                corner = j + most < n
                line = F.greatest(n - 1 - j + most, F.lit(0))
                bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.least(line, F.lit(width - 1)))
                moved = F.when(right.bitwiseAND(bit) != 0, 1).when(left.bitwiseAND(bit) != 0, -1).otherwise(0)
                cost = F.when(corner, F.when(d.bitwiseAND(top) != 0, 0).otherwise(1)).otherwise(moved)
                low = shifted(d)
                return F.struct(
                    left.bitwiseOR(F.bitwise_not(low.bitwiseOR(right)).bitwiseAND(every)).alias("up"),
                    low.bitwiseAND(right).alias("down"),
                    (acc["distance"] + cost).alias("distance"),
                )

            return bind(diagonal, finish)

        return bind(equal, advance)

    start = F.struct(
        F.lit(((1 << (most + 1)) - 1) << most).cast("bigint").alias("up"),
        F.lit(0).cast("bigint").alias("down"),
        F.least(n, F.lit(most)).alias("distance"),
    )
    columns = F.when(m > 0, F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.when(F.abs(n - m) > most, F.lit(most + 1)).otherwise(F.aggregate(columns, start, column, lambda acc: acc["distance"]))


def line_rows(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``line_no`` from 0, ``line``, ``n`` words, ``h``) of every line with a word; white space is evened out."""
    evened = F.regexp_replace(F.col(text), r"[\x20\x09\x0B-\x0D]+", " ")
    rows = documents.where(F.col(key).isNotNull()).select(key, F.posexplode(F.split(evened, "\n")).alias("line_no", "line"))
    rows = rows.select(key, "line_no", F.trim("line").alias("line")).where(F.col("line") != "")
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return rows.select("*", n.alias("n"), F.xxhash64("line").alias("h"))


def _half_keys(words: Column, n: Column) -> Column:
    """Hashes of both halves of a line, cut by its own length and as a line of one word less would be cut."""
    keys = []
    for shorter in (0, 1):
        length = n - shorter
        first = F.floor(length / 2).cast("int")
        second = length - first
        keys += [
            F.xxhash64(F.lit(0), length, F.slice(words, F.lit(1), first)),
            F.xxhash64(F.lit(1), length, F.slice(words, n - second + 1, second)),
        ]
    return F.array(*keys)


def _files(words: Column, cut: Column, shared: Column) -> Column:
    """Hashes under which a line meets the lines that share the half ``cut`` and match it in the other.

    Kind 0: one word replaced, by its place. Kind 1: the line with a word left
    out. Kind 2: the line as it is, to meet longer lines of kind 1.
    """
    n = F.size(words)
    length = n - F.floor(cut / 2).cast("int")
    first = F.floor(length / 2).cast("int")
    rest = F.when(cut % 2 == 0, F.slice(words, first + 1, n - first)).otherwise(F.slice(words, F.lit(1), n - (length - first)))

    def without(r: Column, i: Column) -> Column:
        return F.concat(F.slice(r, F.lit(1), i), F.slice(r, i + 2, F.size(r)))

    def file(kind: int, hash_: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), hash_.alias("file"))

    def of_rest(r: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(r) - 1)
        replaced = F.transform(places, lambda i: file(0, F.xxhash64(shared, i, without(r, i))))
        longer = F.transform(places, lambda i: file(1, F.xxhash64(shared, without(r, i))))
        return F.when(cut >= 2, longer).otherwise(F.concat(replaced, F.array(file(2, F.xxhash64(shared, r)))))

    return bind(rest, of_rest)


def near_lines(documents: DataFrame, distinct: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``h``, ``partner``): links between different lines one word edit apart.

    Not every such pair is listed, but lines joined by any chain of pairs are
    joined by these. ``distinct`` has ``h``, ``keys`` and the ``first`` place
    (``id``, ``line``) of each distinct line of ``documents``.
    """
    halves = distinct.where(F.size("keys") > 0).select("h", F.posexplode("keys").alias("cut", "shared"))
    several = halves.groupBy("shared").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high")
    several = materialize(several.select("shared"), "shared-halves")
    cuts = halves.join(several, "shared").groupBy("h").agg(F.collect_set(F.struct("cut", "shared")).alias("cuts"))
    cuts = materialize(cuts, "cuts")
    # Only lines that share a half are read again with their words, each at its first place. That place is looked up
    # once for each such line; carried along with the halves, it would double what they move.
    send = F.broadcast if cuts.count() <= MOST_SENT_PLACES else lambda few: few
    places = distinct.select("h", "first").join(send(cuts.select("h")), "h", "left_semi")
    places = send(places.select(F.col("first.id").alias(key), F.col("first.line").alias("line_no"), "h"))
    again = line_rows(documents, key, text).where(F.col("n") >= MIN_NEAR_WORDS).join(places, [key, "line_no", "h"], "left_semi")
    again = materialize(again.select("h", F.split("line", " ").alias("words")).dropDuplicates(["h"]), "lines-sharing-halves")
    filed = again.join(cuts.select("h", "cuts"), "h").select("h", "words", F.inline("cuts"))
    filed = materialize(filed.select("h", F.inline(_files(F.col("words"), F.col("cut"), F.col("shared")))), "line-files")
    # Lines in a file of kind 0 differ in the same word, so the least stands for all. In the others, the line as it is (kind 2) matches all of kind 1.
    least = [F.min(F.when(F.col("kind") == k, F.col("h"))).alias(f"least_{k}") for k in (0, 2)]
    meets = filed.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), *least).where(F.col("rows") > 1).drop("rows")
    partner = F.when(F.col("kind") == 0, F.col("least_0")).when(F.col("kind") == 1, F.col("least_2"))
    pairs = filed.join(meets, "file").select("h", partner.alias("partner")).where(F.col("partner") != F.col("h")).distinct()
    words = again.select("h", "words")
    compared = pairs.join(words, "h").join(words.select(F.col("h").alias("partner"), F.col("words").alias("other")), "partner")
    return compared.where(banded_distance(F.col("words"), F.col("other"), 1) <= 1).select("h", "partner")


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line that repeats an earlier one.

    Columns: ``key`` and ``line_no`` of the line; ``n_words``; ``first_id`` and
    ``first_line``, the earliest line with the same words if ``exact``, else the
    earliest of its class; ``class_id`` and ``class_line``, the earliest of the
    class in both cases.
    """
    rows = line_rows(documents, key, text)
    split = with_computed_once(rows, words=F.when(F.col("n") >= MIN_NEAR_WORDS, F.split("line", " ")))
    keys = F.when(F.col("words").isNotNull(), _half_keys(F.col("words"), F.col("n"))).otherwise(F.array().cast(NO_KEYS))
    lines = materialize(split.select(key, "line_no", "n", "h", keys.alias("keys")), "line-halves")
    place = F.struct(F.col(key).alias("id"), F.col("line_no").alias("line"))
    distinct = lines.groupBy("h").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
    distinct = materialize(distinct, "distinct-lines")
    roots = smallest_reachable(near_lines(documents, distinct, key, text))
    members = roots.select(F.col("node").alias("h"), "root").union(roots.select("root", "root").distinct())
    placed = members.join(distinct.select("h", "first"), "h")
    earliest = placed.groupBy("root").agg(F.min("first").alias("class_first"))
    classes = placed.join(earliest, "root").select("h", "class_first")
    known = distinct.select("h", "first", "copies").join(classes, "h", "left").where((F.col("copies") > 1) | F.col("class_first").isNotNull())
    found = lines.select(key, "line_no", "n", "h").join(known.withColumn("class_first", F.coalesce("class_first", "first")), "h")
    exact = (F.col(key) != F.col("first.id")) | (F.col("line_no") != F.col("first.line"))
    origin = F.when(exact, F.col("first")).otherwise(F.col("class_first"))
    return found.where(exact | (F.col("first") != F.col("class_first"))).select(
        key, "line_no", F.col("n").alias("n_words"), origin["id"].alias("first_id"), origin["line"].alias("first_line"), exact.alias("exact"),
        F.col("class_first.id").alias("class_id"), F.col("class_first.line").alias("class_line"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that repeat another one; a document left without a word is dropped.

    Lines of fewer than ``MIN_REMOVED_WORDS`` words stay. A column ``n_chars`` is
    brought up to date where a text changes.
    """
    gone, owner = free_name(documents, "gone"), free_name(documents, "owner")
    repeats = repeated_lines(documents).where(F.col("n_words") >= MIN_REMOVED_WORDS)
    repeats = repeats.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("line_no").alias(gone))
    joined = documents.join(repeats, documents["doc_id"] == repeats[owner], "left")
    changed = F.col(gone).isNotNull()
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    shorter = joined.withColumn("text", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")))
    shorter = shorter.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        shorter = shorter.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return shorter.select(*[F.col(f"`{c}`") for c in documents.columns])


def repeated_document_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return repeated_lines(table(spark, data_dir, "documents"))
