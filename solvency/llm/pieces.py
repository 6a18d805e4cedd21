"""Tokenising texts piece by piece, with the ids of known pieces remembered.

Both kinds of BPE vocabulary used here never merge across a blank, so a text
can be cut there, each distinct piece encoded once by the tokenizers library,
and the ids joined.  Words repeat so often that this takes a fraction of the
time of encoding every text afresh, with the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Characters that Unicode calls white space, as the tokenizers' patterns do.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TWO_SPACES = re.compile(f"[{SPACE}]{{2}}")
#: Cuts a text only where byte-level BPE starts a new piece too.
SPACED_PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """A tokenizer that reads special tokens' strings in a text as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def split_words(text: str) -> list[str]:
    """Pieces for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")


def split_spaced(text: str) -> list[str]:
    """Pieces for byte-level BPE, where a word carries the blank before it."""
    if TWO_SPACES.search(text):
        return SPACED_PIECES.findall(text)
    pieces = []
    for number, line in enumerate(text.split("\n")):
        if number:
            pieces.append("\n")
        first, *others = line.split(" ")
        pieces.append(first)
        pieces += [" " + word for word in others]
    return pieces


#: In texts without blanks a piece can be a whole line.
LONGEST_KNOWN = 40


class PieceEncoder:
    """Encodes texts to little-endian id bytes of ``width`` 2 or 4 per token.

    ``mark`` is a text of one token that keeps its neighbours apart; new
    pieces are joined by it, so that the library gets few long strings.  At
    most ``room`` pieces of up to ``LONGEST_KNOWN`` characters are remembered, under
    300 MB in all; others are encoded when they occur.
    """

    def __init__(self, tokenizer, split, mark: str, width: int = 4, room: int = 900_000):
        self.tokenizer, self.split, self.mark, self.room = tokenizer, split, mark, room
        self.kind = f"<u{width}"
        [self.mark_id] = tokenizer.encode(mark, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def _encode_new(self, pieces: Iterable[str]) -> dict[str, bytes]:
        joined, alone = [], []
        for piece in pieces:
            apart = piece and "0" not in piece and not piece[0].isnumeric()
            (joined if apart else alone).append(piece)
        found = {}
        groups = [joined[at:at + 200] for at in range(0, len(joined), 200)] + [[p] for p in alone]
        texts = [self.mark.join(group) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, self.kind)
            if len(group) == 1:
                found[group[0]] = ids.tobytes()
                continue
            cuts = np.flatnonzero(ids == self.mark_id) * ids.itemsize
            starts = [0, *(cuts + ids.itemsize).tolist()]
            raw = ids.tobytes()
            found.update((piece, raw[start:end])
                         for piece, start, end in zip(group, starts, [*cuts.tolist(), len(raw)], strict=True))
        return found

    def encode(self, text: str | None) -> bytes:
        """The text's ids; a missing text counts as empty."""
        pieces = self.split(text or "")
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            new = self._encode_new(set(pieces).difference(self.known))
            ids = b"".join([new[p] if p in new else self.known[p] for p in pieces])
            if len(self.known) < self.room:
                self.known.update((p, i) for p, i in new.items() if len(p) <= LONGEST_KNOWN)
            return ids


#: What this process remembers from task to task: the words or pieces of one operator.
_KEPT: list[dict] = []


def keep_alone(known: dict) -> None:
    """Forgets what other operators remembered in this process, before a task fills ``known``.

    Workers outlive the operators that they run.  Without this, one that serves several
    operators in turn would hold the words of all of them.
    """
    for other in _KEPT:
        if other is not known:
            other.clear()
    _KEPT[:] = [known]


@lru_cache(maxsize=1)
def _word_encoder(path: str, width: int) -> PieceEncoder:
    return PieceEncoder(load_tokenizer(path), split_words, " 0 ", width)


@lru_cache(maxsize=1)
def _byte_encoder(path: str, width: int, load) -> PieceEncoder:
    return PieceEncoder(load(path), split_spaced, " 0", width)


def word_encoder(path: str, width: int = 2) -> PieceEncoder:
    """For vocabularies that drop white space and mark the ends of words.

    A worker keeps its encoder, and so the known pieces, from task to task.
    """
    encoder = _word_encoder(path, width)
    keep_alone(encoder.known)
    return encoder


def byte_encoder(path: str, width: int = 2, load=load_tokenizer) -> PieceEncoder:
    """For byte-level BPE; kept from task to task like the other."""
    encoder = _byte_encoder(path, width, load)
    keep_alone(encoder.known)
    return encoder


def rows_of(batches: Iterable, *columns: str) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred at a time in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(*(part.column(part.schema.get_field_index(c)).to_pylist() for c in columns))


def batches_of(rows: Iterable[tuple], schema, size: int = 1024) -> Iterator:
    """Arrow batches of at most ``size`` rows with the given Arrow schema."""
    import pyarrow as pa

    def batch(part):
        return pa.RecordBatch.from_arrays(
            [pa.array(values, f.type) for values, f in zip(zip(*part), schema)], schema=schema)

    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield batch(part)
            part = []
    if part:
        yield batch(part)
