"""Line-first cleaning of web text, with built-in functions only.

Each line is judged on its own: does it end like prose, is it navigation, is
it boilerplate, is it made of symbols or shouting? Failing lines are removed,
and a document that loses too much of its text that way is rejected. A few
whole-document counts (words, repeated lines, repeated three-word windows)
reject texts that are too short or repeat themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's verdict.

    ``closing``: a line ends like prose if it matches, in whatever script. A line
    of at least ``long_line`` words may end in any way, since feeds cut paragraphs;
    so may one that matches ``unspaced``, in scripts that put no spaces between words.
    ``marks``: signs that separate menu entries, decorate or shout; a line with
    more than ``max_marks`` of them per word is navigation or noise.
    ``boilerplate``: page furniture, matched in lower case; it counts only in
    lines of at most ``boilerplate_words`` words, as prose may quote it.
    ``max_lost``: largest share of characters a kept document may lose.
    """

    closing: str = r"[.!?…:;。．！？：；।॥؟؛۔։።፧។၊။][\"'»”’)\]」』】）]*\s*$"
    long_line: int = 8
    unspaced: str = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{16}"
    marks: str = "#*$%&|<>!?»›"
    max_marks: float = 0.3
    boilerplate: str = (
        r"\b(?:all rights reserved|accept (all )?cookies|we use cookies|cookie policy|privacy policy|terms of (use|service)"
        r"|enable javascript|click here|read more|sign (in|up)|log ?in|subscribe (now|to)|share (this|on)|lorem ipsum"
        r"|skip to (main )?content|back to top)"
    )
    boilerplate_words: int = 25
    max_lost: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def passing_lines(lines: Column, rules: LineRules) -> Column:
    """The lines that stay, of an array of them. Blank lines stay; they carry no text."""

    def measured(line: Column) -> Column:
        marks = F.length(F.regexp_replace(line, f"[^{rules.marks}]+", ""))
        return F.struct(line.alias("line"), F.size(words_of(line)).alias("n"), marks.alias("marks"))

    def passes(x: Column) -> Column:
        line, n = x["line"], x["n"]
        return (n == 0) | (
            (x["marks"] <= rules.max_marks * n)
            & ((n >= rules.long_line) | line.rlike(rules.closing) | line.rlike(rules.unspaced))
            & ((n > rules.boilerplate_words) | ~F.lower(line).rlike(rules.boilerplate))
        )

    return F.transform(F.filter(F.transform(lines, measured), passes), lambda x: x["line"])


def judged(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Every row of ``documents`` with its counts, its cleaned text and the verdict.

    The input row is the struct column ``row``, so its columns can clash with
    nothing. Beside it: ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols``; ``n_dup_lines`` (lines with a word that equal an earlier
    one); ``n_repeat_words`` (words in three-word windows that occur at least
    twice); ``base_failed`` (too few words, or too many repeated ones);
    ``clean_text`` (the lines that passed); ``kept``. A null text counts as
    empty and is rejected for its length.

    Repeated windows are found by sorting: each window is a number with its
    hash in the high bits and its position in the low ones, so equal windows
    become neighbours. Different windows can share a hash, so those found are
    sorted again by their words. Each repeated window then adds the words up to
    the next one, three at most. The work stays near-linear in a very long text.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    base = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")).select(
        "row", words_of(text).alias("words"), F.split(text, "\n").alias("lines")
    )
    # Arrays that a lambda looks into are columns of an earlier step, so they are computed once per row.
    counted_words = base.select(
        "row",
        "lines",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.bin(F.size("words"))).alias("bits"),
    )
    bits = F.col("bits")

    def window(word: Column, at: Column) -> Column:
        # The two last windows are shorter, which no whole window's hash matches.
        hashed = F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))
        return F.call_function("shiftleft", hashed, bits) + at

    def same_window(a: Column, b: Column) -> Column:
        return F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)

    def repeats(x: Column, at: Column) -> Column:
        return same_window(x, F.get("windows", at + 1)) | same_window(x, F.get("windows", at - 1))

    def spelled(x: Column) -> Column:
        at = x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        three = [F.get("words", (at + i).cast("int")).alias(f"word{i}") for i in range(3)]
        return F.struct(F.struct(*three).alias("window"), at.alias("at"))

    def same_words(x: Column, at: Column) -> Column:
        near = [F.get("alike", at + step)["window"] for step in (1, -1)]
        return x["window"].eqNullSafe(near[0]) | x["window"].eqNullSafe(near[1])

    windows = counted_words.withColumn("windows", F.sort_array(F.transform("words", window)))
    alike = windows.withColumn("alike", F.sort_array(F.transform(F.filter("windows", repeats), spelled))).drop(
        "windows", "words", "bits"
    )
    repeated = alike.withColumn(
        "repeated", F.sort_array(F.transform(F.filter("alike", same_words), lambda x: x["at"]))
    ).drop("alike")
    following = F.slice("repeated", F.lit(2), F.greatest(F.size("repeated"), F.lit(1)))
    gaps = F.zip_with("repeated", following, lambda a, b: F.least(F.lit(3).cast("long"), b - a))

    filled = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # A generator keeps filters on its columns above it. Pushed further down,
    # they would compute the arrays anew for each element that a lambda looks at.
    counts = F.struct(
        "n_words",
        "word_chars",
        F.length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap).alias("n_repeat_words"),
        F.array_join(passing_lines(F.col("lines"), rules), "\n").alias("clean_text"),
    )
    counted = repeated.select("row", F.inline(F.array(counts)))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    enough = F.length("clean_text") >= (1 - rules.max_lost) * F.length(text)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def clean_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents, all columns as they were but ``text`` cleaned and ``n_chars`` (if there) to match."""
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    columns = [changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns]
    return judged(documents, rules).filter("kept").select(*columns)
