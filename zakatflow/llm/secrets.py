"""Credentials in texts, found by pattern and by the company they keep.

Strong forms (a labelled password, an access key id, a long hex string) are
reported wherever they stand. A bare key-like string or a web address proves
nothing alone: it is reported only if the parts that would complete a credential
stand within ``SCOPE`` characters of it. Those neighbours are found by an interval
join on blocks of text, so a part meets only parts of the blocks that it covers and
of those within scope.
Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import let
from .text import text_or_empty

#: Strong kinds in order of report: pattern, and the group and length that make a match count.
#: Forms that need no more than a length have it in the pattern, which keeps the matches few.
STRONG = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Weak kinds: a bare secret of 40 characters, and the address of a service.
WEAK = {
    "bare": r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""https?://[^\s"'<>]+""",
}
#: For a weak kind, the kinds of which one each must be near.
COMPLEMENTS = {"bare": (("access",),), "endpoint": (("access",), ("assign", "bare"))}
SCOPE = 400
KINDS = [*STRONG, *WEAK]


def spans_of(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs (start, rank, kind, end), in code points, end exclusive.

    A match starts after the texts between matches and the matches before it.
    """
    between = lambda: F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else matches
    span = lambda start, end: F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>").alias("found"))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["before"]
        here = F.when(x["value"] >= least, F.array(span(start, start + x["length"])))
        return F.struct((start + x["length"]).alias("at"), F.concat(seen["found"], F.coalesce(here, nothing["found"])).alias("found"))

    parts = F.arrays_zip(F.slice(between(), 1, F.size(matches)).alias("before"), matches.alias("length"), values.alias("value"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(parts, nothing, step, lambda seen: seen["found"])).otherwise(nothing["found"])


def _linked(parts: DataFrame) -> DataFrame:
    """(_key, _linked): the weak spans of each distinct text whose complements are within scope."""
    spans = parts.dropDuplicates(["_key"]).select("_key", F.explode("_parts").alias("s")).select("_key", "s.*")
    block = lambda place: F.floor(place / SCOPE)
    found = None
    for kind, needs in COMPLEMENTS.items():
        weak = spans.where(F.col("kind") == kind)
        covered = F.explode(F.sequence(block(F.col("start")), block(F.col("end"))))
        for near in needs:
            reach = F.explode(F.sequence(block(F.greatest(F.col("start") - SCOPE, F.lit(0))), block(F.col("end") + SCOPE)))
            other = spans.where(F.col("kind").isin(*near)).select("_key", F.col("start").alias("from"), F.col("end").alias("to"), reach.alias("block"))
            close = (F.col("w.start") <= F.col("o.to") + SCOPE) & (F.col("w.end") >= F.col("o.from") - SCOPE)
            blocks = weak.withColumn("block", covered).alias("w")
            # A span may meet its company in several blocks, and each kind of company in another one.
            weak = blocks.join(other.alias("o"), (F.col("w._key") == F.col("o._key")) & (F.col("w.block") == F.col("o.block")) & close, "left_semi").drop("block").distinct()
        found = weak if found is None else found.unionByName(weak)
    return found.groupBy("_key").agg(F.collect_list(F.struct("start", "rank", "kind", "end")).alias("_linked"))


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of structs (start, rank, kind, end) in ``out_col``, by start, then kind.

    Places are code points, ends exclusive. Strong spans of one kind never overlap;
    spans of different kinds may. A null text has no spans. An existing ``out_col``
    is replaced; other columns and repeated rows stay as they are.
    """
    text = text_or_empty(text_col)
    strong = F.concat(*[spans_of(text, kind, *rule) for kind, rule in STRONG.items()])
    weak = F.concat(*[spans_of(text, kind, pattern) for kind, pattern in WEAK.items()])
    found = docs.withColumn("_strong", strong).withColumn("_weak", F.when(F.exists("_strong", lambda s: s["kind"] == "access"), weak))
    partial = F.size(F.coalesce("_weak", F.array())) > 0
    # Texts without weak parts get a key of their own that meets nothing, spread over the partitions.
    keyed = found.withColumn("_key", F.when(partial, F.sha2(text, 256)).otherwise(F.xxhash64(text).cast("string")))
    linked = _linked(keyed.where(partial).select("_key", F.concat("_strong", "_weak").alias("_parts")))
    both = F.array_sort(F.concat("_strong", F.coalesce("_linked", F.array())))
    done = keyed.join(linked, "_key", "left").withColumn("_all", both)
    kept = [c for c in docs.columns if c != out_col]
    return done.select(*kept, F.col("_all").alias(out_col))


def redact(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; overlapping spans share one mark. Null texts stay null."""
    text, n = F.col(text_col), F.length(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], text.substr(done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], more).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("_secrets", start, step, lambda done: F.concat(done["out"], text.substr(done["at"] + 1, n)))
    found = find_secrets(docs, text_col, "_secrets")
    return found.withColumn(text_col, F.when(F.size("_secrets") > 0, clean).otherwise(text)).select(*docs.columns)
