"""Quality rules as a short-circuit cascade.

A rule rejects a text by measures of it. How much each rule costs and how often
it rejects is measured on a small sample; the rules then run in order of
rejections per second, and a text that one rule rejects is spared the others.
Everything is column expressions. The order changes the time taken and which rule
is named as the reason, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import text_or_empty

#: White space between words, and characters that prose rarely holds.
SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
#: Rows that rules are timed on, the longest text among them, and how often each row is judged in a timing.
SAMPLE_ROWS, SAMPLE_CHARS, SAMPLE_PASSES = 500, 20_000, 4

Measures = dict[str, Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns measures of a text into a boolean column."""

    name: str
    rejects: Callable[[Measures], Column]


#: What a text must show to be kept. The first two hold for any text; the others catch junk.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("mostly_symbols", lambda m: 5 * m["n_symbols"] > m["word_chars"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"])),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice.

    Windows are sorted by hash, then position, so equal ones become neighbours; then
    the words under them are counted along their positions.
    """
    windows = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(windows, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(h: Column) -> Column:
        keys = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        return let(keys, lambda k: let(F.sort_array(repeated(k)), under))

    def repeated(k: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
        return F.transform(F.filter(k, lambda x, j: same(x, F.get(k, j + 1)) | same(x, F.get(k, j - 1))), lambda x: x["place"])

    def under(places: Column) -> Column:
        gaps = F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(text: Column, words: Column | None = None) -> Measures:
    """Expressions for what rules may ask about a text, all long.

    ``words``: a column that already holds ``words_of(text)``, if there is one.
    """
    words = words_of(text) if words is None else words
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t-\r]")))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(words, repeated_words),
    }
    return {name: value.cast("long") for name, value in found.items()}


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second on the first ``SAMPLE_ROWS`` texts of moderate length."""
    text = text_or_empty(text_col)
    rows = docs.select(text.alias("text")).where(F.length(text) <= SAMPLE_CHARS).take(SAMPLE_ROWS)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, "text string").coalesce(1)
    again = sample.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_PASSES))))
    judged = measures(F.concat("text", F.lit(" "), F.col("pass").cast("string")))

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = again.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, found

    timed(F.length("text") < 0)
    idle, _ = timed(F.length("text") < 0)
    rate = {}
    for rule in rules:
        took, found = timed(rule.rejects(judged))
        rate[rule.name] = found / max(took - idle, 1e-3)
    return sorted(rules, key=lambda rule: -rate[rule.name])


def first_rejection(rules: list[Rule], found: Measures) -> Column:
    """The name of the first rule that rejects a text, null if none does; later rules aren't evaluated."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.rejects(found), F.lit(rule.name))
    return chain.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", out_col: str = "rejected_by") -> DataFrame:
    """``docs`` with the name of a rule that rejects the text in ``out_col``, null for texts to keep.

    A null text counts as empty. An existing ``out_col`` is replaced; other columns
    and repeated rows stay as they are.
    """
    return docs.withColumn(out_col, first_rejection(order_rules(docs, rules, text_col), measures(text_or_empty(text_col))))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects.

    A null text counts as empty; repeated rows are judged alike and stay or go together.
    The text is cut into words once, and rules behind the first rejection aren't evaluated.
    """
    order, text = order_rules(docs, rules, text_col), text_or_empty(text_col)
    return docs.where(let(words_of(text), lambda words: first_rejection(order, measures(text, words))).isNull())
