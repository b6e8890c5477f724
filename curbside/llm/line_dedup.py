"""Remove lines that came before in the corpus, word for word or nearly so.

An exact set-similarity join: the distinct words of a line are ordered from
rare to common.  Two lines that share enough words must share a run of words
among their first ones, as each word that only one of them has can break only
a few runs.  Lines that share a run are first compared with the earliest of
them.  A line that is similar to it is then only compared with lines before
that one, so the variants of a frequent line are not compared with each other.
Sizes and 64-bit summaries of the words rule out most candidates; the rest
is settled by the exact Jaccard similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.batches import written
from curbside.workspace import run_dir

#: Groups of words whose frequency is counted together; any order of words gives the same result.
_GROUPS = 1 << 16
#: Words of the longest run that makes a key.
_LONGEST_RUN = 4
#: Length of the summaries of lines in large groups, in 64 bits.
_PARTS = 4


def _plain_text(docs: DataFrame) -> Column:
    """Lower-case text with every white space but line feeds as a blank."""
    text = F.lower(F.coalesce(docs["text"], F.lit("")))
    for space in "\t\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def _words(line: str | Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Lines of at least ``least_words`` words: ``place``, ``line_id`` and ``line``."""
    lines = docs.select("doc_id", F.posexplode(F.split(_plain_text(docs), "\n")).alias("line_no", "line"))
    lines = lines.where(F.trim("line") != "")
    if least_words > 1:
        lines = lines.where(F.size(_words("line")) >= least_words)
    return lines.select(F.struct("doc_id", "line_no").alias("place"), F.xxhash64("line").alias("line_id"), "line")


def _hashes(line: str | Column) -> Column:
    return F.array_distinct(F.transform(_words(line), lambda word: F.xxhash64(word)))


def _group(word: Column) -> Column:
    """The last two bytes of a hash."""
    return word.bitwiseAND(F.lit(_GROUPS - 1))


def _frequencies(lines: DataFrame) -> Column:
    """An array with the level of the words of each group: twice the logarithm of the number of lines with one."""
    words = lines.select(F.explode("short").alias("word")).groupBy("word").count()
    counts = {r["word"] + _GROUPS // 2: r["count"] for r in words.collect()}
    levels = ",".join(str(round(2 * math.log2(counts.get(g, 0) + 1))) for g in range(_GROUPS))
    return F.split(F.lit(levels), ",").cast("array<tinyint>")


def _lost(threshold: float, longest: int) -> float:
    """The most weight of runs that a line can lose to differing words, for each of its own words.

    A run of n words weighs 1/n.  A word that the other line lacks breaks runs of weight 1 at most.  One that only
    the other line has breaks less, as a run must go on behind it.
    """
    return (1 - threshold) * max(1, (1 - 1 / longest) / threshold)


def _keys(lines: DataFrame, threshold: float) -> DataFrame:
    """Lines by hashes of runs of words, of which any two similar lines share one: ``key``, ``id``.

    A run starts at each word, in the order from rare to common.  It is longer where words are common, so that few
    lines share one by chance, however many lines there are.  The end of a line cuts it short.  A line has the keys
    of its first runs, until these weigh more than what differing words can break.
    """
    frequencies = _frequencies(lines)
    longest = max(n for n in range(1, _LONGEST_RUN + 1) if 1 / n > _lost(threshold, n) + 1e-9)
    # With n words that each stand in fewer lines than lines ** (1 - 1/n), about one line has all of them by chance.
    size = math.log2(lines.count() + 1)
    below = {n: (int(2 * size * (1 - 1 / n)) + 1) << 56 for n in range(2, longest)}

    def rank(word: Column) -> Column:
        level = F.coalesce(F.get(frequencies, _group(word)), F.lit(0).cast("tinyint")).cast("long")
        return F.shiftleft(level, 56).bitwiseOR(word.bitwiseAND(F.lit((1 << 56) - 1)))

    def run_length(word: Column) -> Column:
        length = F.lit(longest)
        for n in sorted(below, reverse=True):
            length = F.when(word < below[n], n).otherwise(length)
        return length

    ranked = lines.select("id", F.sort_array(F.transform(_hashes("line"), rank)).alias("words"))
    ends = {n: F.size(F.filter("words", lambda word: word < below[n])) for n in below}
    ranked = ranked.select("id", "words", *[end.alias(f"end{n}") for n, end in ends.items()])
    # The number of runs whose weights exceed the loss: ``start`` runs of shorter lengths leave ``rest`` of it.
    start, rest, steps = F.lit(0), F.size("words") * _lost(threshold, longest), []
    for n in below:
        weight = (F.col(f"end{n}") - start) / n
        steps.append((weight > rest + 1e-9, start + F.floor(rest * n + 1e-9) + 1))
        start, rest = F.col(f"end{n}"), rest - weight
    number = start + F.floor(rest * longest + 1e-9) + 1
    for enough, runs in reversed(steps):
        number = F.when(enough, runs).otherwise(number)
    starts = ranked.select("id", "words", F.posexplode(F.slice("words", F.lit(1), number.cast("int"))).alias("at", "word"))
    return starts.select("id", F.xxhash64(F.slice("words", F.col("at") + 1, run_length(F.col("word")))).alias("key"))


def _parities(words: str, parts: int) -> Column:
    """``parts`` times 64 bits, each telling whether an odd number of the words belong to it by their hash.

    Two sets differ in at least as many words as these bits differ.  ``parts`` is a power of two, up to 1,024.
    """

    def parity(part: int) -> Column:
        own = F.filter(words, lambda word: F.shiftright(word, 6).bitwiseAND(F.lit(parts - 1)) == part) if parts > 1 else words
        bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))

    return F.struct(*[parity(part).alias(f"part{part}") for part in range(parts)])


def _similar(pairs: DataFrame, lines: DataFrame, words: Column, threshold: float, folder: str) -> DataFrame:
    """Those of ``pairs`` (``later``, ``earlier``) whose ``words`` are similar.

    Different words may stand as one in ``words``, which never hides a similar pair.
    """
    # Once stored, a short list is known to be short, and lines need no shuffle to be looked up in it.
    paired = written(pairs.select(F.explode(F.array("later", "earlier")).alias("id")).distinct(), f"{folder}-lines")
    words = lines.join(paired, "id").select("id", words.alias("words"))
    later = words.select(F.col("id").alias("later"), F.col("words").alias("own"))
    earlier = words.select(F.col("id").alias("earlier"), F.col("words").alias("other"))
    merged = F.size("own") - F.size(F.array_distinct("own"))
    common = F.size(F.array_intersect("own", "other")) + merged
    similar = common * (1 + threshold) >= (F.size("own") + F.size("other")) * threshold - 1e-9
    return pairs.join(later, "later").join(earlier, "earlier").where(similar).select("later", "earlier")


def _near(x: str, y: str, threshold: float, parts: int) -> Column:
    """Whether the sizes and summaries of two lines allow that they are similar."""
    sizes = F.least(f"{x}.size", f"{y}.size") >= F.greatest(f"{x}.size", f"{y}.size") * threshold - 1e-9
    allowed = (F.col(f"{x}.size") + F.col(f"{y}.size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    bits = [F.bit_count(F.col(f"{x}.odd.part{n}").bitwiseXOR(F.col(f"{y}.odd.part{n}"))) for n in range(parts)]
    return sizes & (sum(bits, F.lit(0)) <= allowed)


def _matches(pairs: DataFrame, lines: DataFrame, threshold: float, folder: str) -> DataFrame:
    """The earliest line of ``pairs`` (``later``, ``earlier``) that is similar to each later one: ``id``, ``match``.

    Summaries and then words of two bytes settle nearly all pairs, and only the rest is compared in full.
    """
    later = lines.select(F.col("id").alias("later"), F.struct("size", "odd").alias("y"))
    earlier = lines.select(F.col("id").alias("earlier"), F.struct("size", "odd").alias("x"))
    near = pairs.join(later, "later").join(earlier, "earlier").where(_near("x", "y", threshold, 1)).select("later", "earlier")
    near = written(near, f"{folder}-near")
    likely = written(_similar(near, lines.select("id", "short"), F.col("short"), threshold, f"{folder}-near"), f"{folder}-likely")
    found = _similar(likely, lines.select("id", "line"), _hashes("line"), threshold, f"{folder}-likely")
    return written(found.groupBy(F.col("later").alias("id")).agg(F.min("earlier").alias("match")), f"{folder}-matches")


def repeated_lines(docs: DataFrame, threshold: float = 0.8, least_words: int = 1) -> DataFrame:
    """Lines to remove, as an equal or similar line stands earlier.

    Lines are in the order of ``doc_id`` and line number.  Similar means a
    Jaccard similarity of their distinct lower-case words of ``threshold`` or
    more.  Lines of fewer than ``least_words`` words are left alone; by default
    only blank ones.

    Returns ``doc_id``, ``line_no`` (from 0), ``match_doc_id`` and
    ``match_line_no`` of the earliest line that is equal or similar.  A match
    may itself be removed for a line before it.  Rows with a NULL ``doc_id``
    come first.  Of rows that repeat a ``doc_id``, equal lines with the same
    number count as one.  NULL and empty texts have no lines to remove.
    """
    folder = run_dir(docs.sparkSession, "line-dedup")
    lines = _lines(docs, least_words)
    places = written(lines.select("line_id", "place"), f"{folder}/places")
    firsts = places.groupBy("line_id").agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    # Numbers in the order of the lines stand for them from here on.
    firsts = written(firsts, f"{folder}/firsts").orderBy("place").withColumn("id", F.monotonically_increasing_id())
    firsts = written(firsts, f"{folder}/numbers")

    unique = lines.groupBy("line_id").agg(F.any_value("line").alias("line")).join(firsts.select("line_id", "id"), "line_id")
    unique = unique.select("id", "line", _hashes("line").alias("words"))
    short = F.transform("words", lambda word: (_group(word) - _GROUPS // 2).cast("smallint"))
    unique = unique.select("id", "line", F.size("words").alias("size"), short.alias("short"), _parities("words", 1).alias("odd"))
    unique = written(unique, f"{folder}/lines")

    group = Window.partitionBy("key")
    shared = _keys(unique, threshold).withColumns({"first": F.min("id").over(group), "lines": F.count("*").over(group)})
    shared = written(shared.where("id > first"), f"{folder}/shared")
    pairs = shared.select(F.col("id").alias("later"), F.col("first").alias("earlier")).distinct()
    early = _matches(pairs, unique, threshold, f"{folder}/early")

    # Other lines of a group matter where they come before the match found so far.  In a large group, many lines
    # share several runs with lines that are not quite similar, so these are told apart by longer summaries.
    several = shared.where("lines > 2")
    known = unique.join(written(several.select("id").distinct(), f"{folder}/several"), "id").join(early, "id", "left")
    known = known.select("id", "size", _parities("short", _PARTS).alias("odd"), F.coalesce("match", "id").alias("before"))
    others = written(several.join(written(known, f"{folder}/known"), "id"), f"{folder}/others")
    x, y = others.alias("x"), others.where("before > first").alias("y")
    near = _near("x", "y", threshold, _PARTS)
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.before")) & near)
    pairs = pairs.select(F.col("y.id").alias("later"), F.col("x.id").alias("earlier")).distinct()
    late = _matches(pairs, unique, threshold, f"{folder}/late")

    matches = early.union(late).groupBy("id").agg(F.min("match").alias("match"))
    matches = matches.join(firsts.select(F.col("id").alias("match"), F.col("place").alias("similar")), "match")
    repeated = firsts.join(matches, "id", "left").where("copies > 1 or similar is not null")
    repeated = repeated.select("line_id", F.least("place", "similar").alias("match"))
    found = places.join(repeated, "line_id").where("match < place")
    return found.select("place.*", F.col("match.doc_id").alias("match_doc_id"), F.col("match.line_no").alias("match_line_no"))
