"""Byte-level BPE by a table of ranks, and its exact reversal.

The ranks become a BPE model of the tokenizers library, whose vocabulary
writes each byte as one printable character.  Missing texts count as empty
and give no ids.  Every other column of the input is left out of the results.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from solvency.llm.pieces import batches_of, byte_encoder, rows_of

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_tokenizer(path: str):
    """A tokenizer that merges the neighbours whose joined bytes rank first."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    ranks = read_ranks(path)
    written = byte_characters()
    names = {token: "".join(written[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
        merges += sorted((c for c in cuts if c[0] in ranks and c[1] in ranks),
                         key=lambda c: (ranks[c[0]], ranks[c[1]]))
    tokenizer = Tokenizer(models.BPE({names[t]: r for t, r in ranks.items()},
                                     [(names[a], names[b]) for a, b in merges]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def token_bytes(path: str) -> list[bytes]:
    """Each id's bytes, by id; ids that the ranks leave free have none."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def token_offsets(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token starts in the text's UTF-8 bytes."""
    ends = np.cumsum(lengths[ids])
    return ends - lengths[ids]


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
           offsets: bool = False) -> DataFrame:
    """``key`` and the text's ids as little-endian 32-bit integers.

    With ``offsets``, also the byte at which each token starts, in the same form.
    """
    def run(batches):
        import os

        import pyarrow as pa
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = byte_encoder(ranks_path, width=4, load=rank_tokenizer)
        lengths = np.array([len(t) for t in token_bytes(ranks_path)])
        fields = [("key", pa.int64()), ("ids", pa.binary())] + [("starts", pa.binary())] * offsets

        def rows():
            for name, body in rows_of(batches, "key", "text"):
                ids = encoder.encode(body)
                if offsets:
                    starts = token_offsets(np.frombuffer(ids, "<u4"), lengths)
                    yield name, ids, starts.astype("<u4").tobytes()
                else:
                    yield name, ids

        yield from batches_of(rows(), pa.schema(fields))

    schema = "key long, ids binary" + ", starts binary" * offsets
    return (docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("key", key))


def decode(encoded: DataFrame, ranks_path: str, key: str = "doc_id", as_text: bool = False) -> DataFrame:
    """``key``, ``ids`` and the ids' ``bytes``, and ``starts`` where ``encoded`` has them.

    With ``as_text``, also the bytes as ``text``.  Ids may begin or end within
    a character, as cut sequences do: the bytes are exact, and the text shows a
    replacement character for an incomplete one.
    """
    kept = ["ids"] + ["starts"] * ("starts" in encoded.columns)

    def run(batches):
        import pyarrow as pa
        table = token_bytes(ranks_path)
        fields = [("key", pa.int64()), *((c, pa.binary()) for c in kept), ("bytes", pa.binary())]
        fields += [("text", pa.string())] * as_text

        def rows():
            for row in rows_of(batches, "key", *kept):
                raw = b"".join(map(table.__getitem__, np.frombuffer(row[1] or b"", "<u4").tolist()))
                yield (*row, raw, raw.decode("utf-8", "replace")) if as_text else (*row, raw)

        yield from batches_of(rows(), pa.schema(fields))

    schema = "key long, " + "".join(f"{c} binary, " for c in kept) + "bytes binary" + ", text string" * as_text
    return (encoded.select(encoded[key].cast("long").alias("key"), *kept)
            .mapInArrow(run, schema).withColumnRenamed("key", key))
