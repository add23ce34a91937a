"""Removal of lines that recur across documents, by log templates.

As in log parsing, a line belongs to a template found along a tree of fixed depth: its
number of words, its leading words, then what stays constant after them. Words with
digits are variable. For lines of a few words, each leaf of the tree learns from its lines
which later places hold the same word nearly always; the others are variable. In a longer
line one half of the words after the leading ones may vary. Lines of templates that recur across documents (navigation, licences, notices,
shared passages) are dropped. A passage may also stand in the middle of a paragraph, so a
longer line of several sentences is parsed sentence by sentence, very short ones with
their neighbours.
Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.links import connected_components
from darkstore.llm.scratch import Scratch

# Whole words that hold a digit; possessive, so that long words cost no more than others.
_VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_AFTER_SENTENCE = r"(?<=[.!?] )"
# A part of a text is numbered by its line (upper half) and its place there (lower half).
_LINE = 1 << 32


@dataclass(frozen=True)
class Settings:
    least_documents: int = 5  #: different texts in which a recurring template occurs
    leaf_words: int = 2  #: leading words of a leaf whose later places are learnt
    constant_share: float = 0.8  #: a place is constant if this share of the leaf's lines agree on its word
    constant_words: float = 0.6  #: a learnt template has at least this share of constant words, leading ones included
    leading_words: int = 4
    half_from: int = 16  #: lines of so many words may vary in one half, or are parsed by sentence
    pair_words: int = 8  #: two sentences with fewer words may recur by chance
    copy_share: float = 0.4  #: near copies have this much of their joint parts and bytes in common
    bins: int = 32  #: so many of a text's parts at most tell its copies


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """The words with variable ones masked. Most texts have only words and single blanks, for which a plain split is enough."""
    text = F.trim(text)
    return F.when(text.rlike(r"[0-9]|[^\S ]|  "), F.split(F.regexp_replace(text, _VARIABLE, "0"), r"\s+")).otherwise(F.split(text, " "))


def sentences(line: Column, settings: Settings) -> Column:
    """The parts of a line that may recur by themselves; together they are the line."""
    long = line.rlike(f"^(?:[^ ]*+ ){{{settings.half_from - 1}}}")
    return F.when(long, F.split(line, _AFTER_SENTENCE)).otherwise(F.array(line))


def template_keys(words: Column, whole: Column, settings: Settings) -> Column:
    """One key for the whole line or sentence with its variable words masked, and for longer lines one for each constant half."""
    n, lead = F.size(words), settings.leading_words
    half = F.floor((n - lead) / 2).cast("int")
    start = F.slice(words, 1, lead)
    return F.when(n >= settings.half_from, F.array(
        whole, F.xxhash64(F.lit(1), n, start, F.slice(words, lead + 1, half)),
        F.xxhash64(F.lit(2), n, start, F.slice(words, lead + 1 + half, n)))).otherwise(F.array(whole))


def _sentence_keys(parts: Column, settings: Settings) -> Column:
    """Per sentence its own keys; a very short one has none and recurs only together with a neighbour."""
    marks = F.transform(parts, lambda part: _with(_words(part), lambda w: _with(F.xxhash64(w), lambda whole: F.struct(
        whole.alias("hash"), F.size(w).alias("words"),
        F.when(F.size(w) >= settings.pair_words, template_keys(w, whole, settings)).otherwise(F.array().cast("array<bigint>")).alias("keys")))))

    def pair(one: Column, other: Column) -> Column:
        short = F.least(one["words"], other["words"]) < settings.pair_words
        return F.when(short & (one["words"] + other["words"] >= settings.pair_words), F.xxhash64(F.lit(3), one["hash"], other["hash"]))

    return _with(marks, lambda m: F.transform(m, lambda own, i: F.concat(
        own["keys"], F.array_compact(F.array(pair(F.get(m, i - 1), own), pair(own, F.get(m, i + 1)))))))


def _parts(line: Column, number: Column, settings: Settings) -> Column:
    """The line's parts with their number, length and keys, and the words of a short line."""
    def marked(parts: Column, words: Column) -> Column:
        keys = F.when(F.size(parts) > 1, _sentence_keys(parts, settings)).otherwise(F.array(F.when(words.isNotNull(), template_keys(words, F.xxhash64(words), settings))))
        short = F.when((F.size(words) < settings.half_from) & (F.size(words) > settings.leaf_words), words)
        return _with(keys, lambda found: F.transform(parts, lambda part, i: F.struct(
            (number * F.lit(_LINE) + i).alias("part"), F.octet_length(part).alias("length"), F.get(found, i).alias("keys"), short.alias("words"))))

    return _with(sentences(line, settings), lambda parts: _with(
        F.when((F.size(parts) == 1) & (F.trim(line) != ""), _words(line)), lambda words: marked(parts, words)))


def _learnt_templates(texts: DataFrame, settings: Settings) -> DataFrame:
    """``(text_id, size, part, key)`` for short lines that fit the template which their leaf has learnt.

    A leaf holds the lines with the same number of words and the same leading words. In a
    leaf of ordinary sentences hardly any later place agrees, so it learns no template.
    """
    lead = settings.leaf_words
    lines = texts.select("text_id", "size", F.explode(F.filter("parts", lambda x: x["words"].isNotNull())).alias("p")) \
        .select("text_id", "size", "p.part", "p.words", F.xxhash64(F.size("p.words"), F.slice("p.words", 1, lead)).alias("leaf"))
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("lines"), F.first(F.size("words")).alias("n")) \
        .where(F.col("lines") >= settings.least_documents)
    places = lines.join(leaves.select("leaf"), "leaf", "left_semi").select("leaf", F.posexplode("words").alias("place", "word")) \
        .where(F.col("place") >= lead).groupBy("leaf", "place", "word").agg(F.count("*").alias("agree"))
    # More than half of a leaf's lines can agree on one word only, so a leaf has at most as many rows here as places.
    constant = places.join(leaves, "leaf").where(F.col("agree") >= settings.constant_share * F.col("lines")) \
        .groupBy("leaf", "n").agg(F.collect_list(F.struct("place", "word")).alias("constant")) \
        .where(F.size("constant") + lead >= settings.constant_words * F.col("n")).select("leaf", "constant")
    fits = F.forall("constant", lambda c: F.get("words", c["place"]) == c["word"])
    return lines.join(constant, "leaf").where(fits).select("text_id", "size", "part", F.xxhash64(F.lit(4), "leaf").alias("key"))


def _first_of_bins(marks: Column) -> Column:
    """The marks with the smallest hash in each bin: a sample of all parts, in which two texts agree as often as they share parts."""
    return _with(F.array_sort(marks), lambda m: F.filter(m, lambda x, i: (i == 0) | (F.get(m, i - 1)["bin"] != x["bin"])))


def _sample(parts: Column, settings: Settings) -> Column:
    """A bounded sample of a text's parts, by one hash of each."""
    return _first_of_bins(F.transform(parts, lambda x: _with(F.xxhash64(F.lit(5), x["keys"][0]), lambda h: F.struct(
        F.pmod(h, F.lit(settings.bins)).alias("bin"), h.alias("hash"), x["length"].alias("length")))))


def _near_copies(texts: DataFrame, scratch: Scratch, settings: Settings) -> DataFrame:
    """``(text_id, copies)`` for texts with near copies; ``copies`` is the same for all of a group."""
    samples = scratch.write(texts.select("text_id", _sample(F.col("parts"), settings).alias("sample")), "samples")
    each = samples.select("text_id", F.explode("sample.hash").alias("part"))
    first = each.groupBy("part").agg(F.min("text_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = each.join(first, "part").where("text_id <> first").select("text_id", "first").distinct()
    others = samples.select(F.col("text_id").alias("first"), F.col("sample").alias("other"))
    compared = pairs.join(samples, "text_id").join(others, "first").select("text_id", "first", F.array_intersect("sample", "other").alias("shared"),
                                                                           _first_of_bins(F.array_union("sample", "other")).alias("joint"))
    length = lambda c: F.aggregate(f"{c}.length", F.lit(0).cast("bigint"), lambda total, x: total + x)
    # A long passage is much of the bytes but few parts, a menu many parts but few bytes; copies share much of both.
    links = compared.where((F.size("shared") >= settings.copy_share * F.size("joint")) & (length("shared") >= settings.copy_share * length("joint")))
    groups = connected_components(links.select(F.col("text_id").alias("a"), F.col("first").alias("b")), scratch, "copies")
    return groups.select(F.col("node").alias("text_id"), F.col("component").alias("copies"))


def drop_recurring_lines(docs: DataFrame, settings: Settings = Settings(), text_column: str = "text") -> DataFrame:
    """The documents without lines of templates that recur across documents.

    A template recurs if ``least_documents`` different texts hold it. Near copies of a
    document share lines without these being boilerplate, so a group of them counts as one
    text: copies keep their own lines and lose those that recur elsewhere too, whatever
    share of a text these fill. Pages that have hardly anything besides the same boilerplate
    are near copies as well. Every row and column stays. Null texts stay null; blank lines are
    kept. A line goes as a whole only if all its sentences do. Repeated rows are treated
    alike and count once.
    """
    scratch = Scratch(docs.sparkSession, "boilerplate")
    text = F.col(text_column)
    mark = F.xxhash64(text).alias("text_id"), F.octet_length(text).alias("size")
    # Hash and length stand for a text, so that no text is moved to count lines; copies count once.
    parts = F.flatten(F.transform(F.split(text, "\n"), lambda line, i: _parts(line, i, settings)))
    parts = F.filter(parts, lambda x: F.size(x["keys"]) > 0).alias("parts")
    texts = scratch.write(docs.where(text.isNotNull()).select(*mark, parts).dropDuplicates(["text_id", "size"]), "texts")

    every = F.array_distinct(F.flatten(F.transform("parts", lambda x: x["keys"])))
    recurring = texts.select(F.explode(every).alias("key")).groupBy("key").agg(F.count("*").alias("texts")) \
        .where(F.col("texts") >= settings.least_documents).select("key")
    found = texts.select("text_id", "size", F.explode("parts").alias("p")) \
        .select("text_id", "size", "p.part", F.explode("p.keys").alias("key")).join(recurring, "key", "left_semi")
    found = scratch.write(found.unionByName(_learnt_templates(texts, settings)), "recurring")

    # Lines that only near copies share are their own text.
    copies = _near_copies(texts.join(found.select("text_id", "size").distinct(), ["text_id", "size"], "left_semi"), scratch, settings)
    templates = found.select("key", "text_id").distinct().join(copies, "text_id", "left") \
        .select("key", F.coalesce("copies", "text_id").alias("text")).distinct() \
        .groupBy("key").agg(F.count("*").alias("texts")).where(F.col("texts") >= settings.least_documents).select("key")
    dropped = scratch.write(found.join(templates, "key").groupBy("text_id", "size")
                            .agg(F.collect_set("part").alias("dropped")), "dropped")

    scratch.drop(*(t for t in scratch.tables if t != "dropped"))

    # The list of dropped lines grows with the corpus, so it is joined by a shuffle at every size.
    own = lambda c: "_" * max(map(len, docs.columns)) + c  # longer than any column of the documents
    dropped = dropped.withColumnsRenamed({c: own(c) for c in dropped.columns}).hint("merge")
    left = F.transform(F.split(text, "\n"), lambda line, i: _with(sentences(line, settings), lambda parts: F.transform(
        F.array_except(F.transform(parts, lambda _, k: i * F.lit(_LINE) + k), F.col(own("dropped"))),
        lambda part: F.get(parts, (part % _LINE).cast("int")))))
    kept = F.array_join(F.transform(F.filter(left, lambda x: F.size(x) > 0), lambda x: F.array_join(x, "")), "\n")
    return docs.join(dropped, (F.xxhash64(text) == F.col(own("text_id"))) & (F.octet_length(text) == F.col(own("size"))), "left") \
        .withColumn(text_column, F.when(F.col(own("dropped")).isNull(), text).otherwise(kept)).select(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its recurring lines."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))
