"""Chat formatting for training on conversations, with the span of every turn.

The template is a black box: a function from turns to text. Each prefix of a
conversation is rendered in turn; what a turn adds to the output of the prefix
before it is the turn's span. A probe in place of the turn's text shows where in
the span the text itself lies, which gives the loss mask. A template whose output
for a longer prefix does not start with the shorter one's rewrites history, and
its spans would mean nothing: such conversations are reported, without spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
#: Stands for a turn's text while its place is looked for; the template must pass it through.
PROBE = "\ue000\ue001"
TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*)</turn>\n", re.S)


def escape(text: str, marks: str = "\\#<") -> str:
    """``text`` with a backslash before each character that could begin a control string."""
    return re.sub(f"([{re.escape(marks)}])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def plain_template(turns: Turns) -> str:
    """``### role: text</turn>`` on a line for each turn, control strings in texts escaped."""
    return "".join(f"### {escape(role, '\\#<:')}: {escape(text)}</turn>\n" for role, text in turns)


def parse_plain(formatted: str) -> Turns:
    """The turns that ``plain_template`` was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def locate(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and each turn's text span in it; None if the template rewrites history."""
    done, spans = "", []
    for i, (role, _) in enumerate(turns):
        output = template(turns[: i + 1])
        probed = template([*turns[:i], (role, PROBE)])
        at = probed.find(PROBE, len(done))
        if not output.startswith(done) or at < 0 or output[:at] != probed[:at]:
            return template(turns), None
        spans.append((at, len(output) - (len(probed) - at - len(PROBE))))
        done = output
    return done, spans


def format_conversations(conversations: DataFrame, template: Callable[[Turns], str] = plain_template, trained: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``n_turns``, ``rewrites_history`` and ``loss_spans``.

    Rows are (conv_id, turn, role, text), in order of ``turn``, ties by role and
    text. A repeated row is a turn of its own; a null role or text is empty; rows
    with a null ``conv_id`` form one conversation. ``loss_spans`` holds the code
    point ranges of the texts of role ``trained``, end exclusive; it is null where
    the template rewrites history. Other columns are left out.
    """

    @F.arrow_udf("formatted string, rewrites_history boolean, loss_spans array<struct<start: long, end: long>>")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for turns in batch.to_pylist():
                pairs = [(x["role"] or "", x["text"] or "") for x in turns]
                text, spans = locate(pairs, template)
                loss = None if spans is None else [{"start": a, "end": b} for (role, _), (a, b) in zip(pairs, spans) if role == trained]
                rows.append({"formatted": text, "rewrites_history": spans is None, "loss_spans": loss})
            yield pa.array(rows, kind)

    kind = pa.struct([("formatted", pa.string()), ("rewrites_history", pa.bool_()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    done = turns.withColumn("done", render("turns"))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "done.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what ``plain_template`` output says: the turns, and the text under the loss mask."""
    from hashlib import sha256

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, masks in batches:
            rows = []
            for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
                turns = parse_plain(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
                rows.append({
                    "n_turns": len(turns), "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
                })
            yield pa.array(rows, kind)

    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", digest("formatted", "loss_spans").alias("x")).select("conv_id", "x.*")
