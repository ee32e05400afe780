"""Token counts of whole texts, for budgets and length limits.

Texts arrive in Arrow batches, are regrouped into batches of about equal bytes,
and only lengths go back to Spark. The vocabulary drops white space and never
joins tokens across it or from a letter to a mark, so every text may be cut there:
a count is the sum over the pieces. Each distinct piece is encoded once and its
length remembered, within a bounded memory that outlasts the task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, byte_groups, text_or_empty

#: Bytes of text that are encoded together, and pieces whose result is remembered.
BATCH_BYTES = 1 << 20
REMEMBERED = 1 << 18
#: White space at which a text may be cut: ASCII only, a subset of what the vocabulary drops.
SPACE = b" \t\n\r\x0b\x0c"
#: Where a letter meets a mark that never joins it in a token.
MARK = re.compile(rb"(?<=[A-Za-z])(?=[!-/:-@\[-`{-~])")


def pieces_of(text: bytes) -> list[bytes]:
    """``text`` cut wherever no token can span the cut, in few distinct pieces.

    The vocabulary has lower case only, but composes letters with their marks before it
    lowers them, so only ASCII pieces are lowered here. Texts that may hold special
    strings, which match as they are written, are cut at white space alone.
    """
    if b"<|" in text:
        return text.split()
    if text.isascii():
        return MARK.sub(b" ", text.lower()).split()
    return [piece.lower() if piece.isascii() else piece for piece in MARK.sub(b" ", text).split()]


class PieceEncoder:
    """Remembers ``value(ids)`` for pieces of text that hold no white space.

    A piece is encoded with the library's defaults for special strings and
    without added tokens.
    """

    def __init__(self, tokenizer_json: str, value) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.value = Tokenizer.from_str(tokenizer_json), value
        self.known: dict[bytes, object] = {}
        self.older: dict[bytes, object] = {}

    @classmethod
    def of_worker(cls, shared: dict, value) -> PieceEncoder:
        """The encoder that earlier tasks of this Python worker left in ``shared``, or a new one.

        ``shared`` is the value of a broadcast, of which every worker keeps its own copy.
        """
        if "encoder" not in shared:
            shared["encoder"] = cls(shared["model"], value)
        return shared["encoder"]

    def learn(self, pieces: set[bytes]) -> None:
        """Put all ``pieces`` into ``known``; encode those not remembered, in batches of equal bytes.

        When half of the memory is full, pieces not used since it was last half full are forgotten.
        """
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        new = []
        for piece in pieces.difference(self.known):
            if piece in self.older:
                self.known[piece] = self.older[piece]
            else:
                new.append(piece)
        for a, b in byte_groups(new, BATCH_BYTES // 8):
            texts = [x.decode() for x in new[a:b]]
            for piece, encoded in zip(new[a:b], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                self.known[piece] = self.value(encoded)


def slices(text: bytes, most: int) -> Iterator[bytes]:
    """``text`` in slices of about ``most`` bytes, cut only at white space."""
    begin = 0
    while len(text) - begin > most:
        end = begin + most
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield text[begin:end]
        begin = end
    yield text[begin:]


def token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``out_col`` (long).

    ``tokenizer_file``: a ``tokenizers`` JSON file whose vocabulary drops white space.
    Null and empty texts have 0 tokens. An existing ``out_col`` is replaced; other
    columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": Path(tokenizer_file).read_text(encoding="utf-8")})

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder.of_worker(shared.value, len)
        for batch in batches:
            texts, counts = as_bytes(batch), []
            for a, b in byte_groups(texts, BATCH_BYTES):
                totals = [0] * (b - a)
                for group in [texts[a:b]] if b - a > 1 else ([x] for x in slices(texts[a], BATCH_BYTES)):
                    pieces = [pieces_of(x) for x in group]
                    encoder.learn(set().union(*pieces))
                    for i, found in enumerate(pieces):
                        totals[i] += sum(map(encoder.known.__getitem__, found))
                counts += totals
            yield pa.array(counts, pa.int64())

    return docs.withColumn(out_col, count(text_or_empty(text_col)))
