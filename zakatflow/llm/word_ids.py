"""Token ids of many texts at once, by way of their distinct words.

The vocabulary drops white space and never joins tokens across it or from a letter to
a mark. So texts are cut into words, and words into pieces, by Arrow; only pieces that
are not remembered go through the ``tokenizers`` library, and the ids of all texts are
gathered from those of their pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text import as_bytes, byte_groups
from .token_counts import slices

#: Bytes of text that are cut and gathered together, and pieces whose ids are remembered.
BATCH_BYTES = 12 << 20
REMEMBERED = 1 << 20
#: A letter and a mark that never joins it in a token.
MARK = r"([A-Za-zÀ-ÖØ-öø-įı-ſ])([!-/:-@\[-`{-~])"
#: Letters that the vocabulary neither changes nor takes apart.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Words of characters that never compose, and so may be lowered first. İ becomes two characters.
PLAIN = r"^[\x00-\x{12F}\x{131}-\x{17F}]*$"


def distinct(values: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The distinct ``values``, and the place of every value among them."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices


def pieces_of(words: pa.Array) -> pa.Array:
    """Every word as a list of pieces that no token joins, in few distinct forms.

    The vocabulary has lower case only, but composes letters with their marks before it
    lowers them, so only plain words are lowered here. Words that may hold special
    strings, which match as they are written, stay whole.
    """
    lowered = pc.if_else(pc.match_substring_regex(words, PLAIN), pc.utf8_lower(words), words)
    cut = pc.replace_substring_regex(lowered, MARK, r"\1 \2")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(words, "<|"), words, cut))


def joined(offsets: pa.Array, lists: pa.Array) -> pa.Array:
    """The ``lists`` between each two ``offsets`` as one list."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordIds:
    """Encodes texts with the library's defaults for special strings and without added tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        # How the model spells each letter.
        self.spelling = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in LETTERS}
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.large_list(pa.uint32()))

    @classmethod
    def of_worker(cls, shared: dict) -> WordIds:
        """The encoder that earlier tasks of this Python worker left in ``shared``, or a new one.

        ``shared`` is the value of a broadcast, of which every worker keeps its own copy.
        """
        if "encoder" not in shared:
            shared["encoder"] = cls(shared["model"])
        return shared["encoder"]

    def each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of one text after the other; null is empty. Long texts are encoded in slices."""
        values = as_bytes(texts)
        for a, b in byte_groups(values, BATCH_BYTES):
            if b - a > 1:
                found = self.encode(values[a:b])
                ids, ends = found.values.to_numpy(), found.offsets.to_pylist()
                yield from (ids[i:j] for i, j in zip(ends, ends[1:]))
            else:
                yield np.concatenate([self.encode([x]).values.to_numpy() for x in slices(values[a], BATCH_BYTES)])

    def encode(self, texts: list[bytes]) -> pa.Array:
        """The ids of every text, as lists."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words, word_at = distinct(split.values)
        cut = pieces_of(words)
        pieces, piece_at = distinct(cut.values)
        of_words = joined(cut.offsets, self.look_up(pieces).take(piece_at))
        return joined(split.offsets, of_words.take(word_at))

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct ``pieces``. When the memory is full, all others are forgotten."""
        at = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(at.is_null())
        places = at.fill_null(-1).to_numpy().copy()
        places[places < 0] = np.arange(len(self.known), len(self.known) + len(new))
        if len(new):
            self.known = pa.concat_arrays([self.known, new])
            self.ids = pa.concat_arrays([self.ids, self.learn(new.to_pylist())])
        found = self.ids.take(pa.array(places))
        if len(self.known) > REMEMBERED:
            self.known, self.ids = pieces, found
        return found

    def learn(self, pieces: list[str]) -> pa.Array:
        """The ids of ``pieces`` from the library. Its model alone does for those of letters only."""
        only_letters = re.compile(f"[{LETTERS}]+").fullmatch
        found = array("I")
        ends = [0]
        for piece in pieces:
            if only_letters(piece):
                found.extend([token.id for token in self.model.tokenize(piece.translate(self.spelling))])
            else:  # a batch of one needs no threads beside the task's own
                found.extend(self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids)
            ends.append(len(found))
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.array(found, np.uint32)))
