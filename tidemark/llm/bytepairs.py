"""Byte-level BPE by a finite-state transducer built while it runs.

Greedy merging by rank has a left-to-right form.  The encoding of a prefix ends in
exactly one token, and a sequence of tokens is the encoding of its bytes exactly when
each neighbouring pair is the encoding of its own bytes.  So reading one byte only
asks which token ends there.  A state holds the places where a token may still have
started, the token before each, and the bytes since the first of them.  When only
the present place is left, all tokens up to it are certain and are written, which
happens within the reach of the longest tokens.

States and transitions are made on first use and shared by all texts of a worker.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordarrays import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

STATE_LIMIT = 300_000
PAIR_LIMIT = 600_000
MEMO_LIMIT = 500_000
NO_TOKEN = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        # The rank of every token, and NO_TOKEN for other beginnings of tokens.
        self.beginnings = {token[:n]: NO_TOKEN for token in ranks for n in range(1, len(token))} | ranks
        self.pairs: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states; in the start state nothing is read and no token is before."""
        self.states: list[tuple[bytes, tuple]] = []
        self.number: dict[tuple, int] = {}
        self.next: list[dict[int, tuple[int, int, bool]]] = []
        self.start = self.intern((b"", ((0, NO_TOKEN),)))

    def intern(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
            self.next.append({})
        return self.number[state]

    def merged(self, data: bytes, stop: int = 1) -> list[int]:
        """Tokens of a short byte string by merging its lowest-ranked pair until ``stop`` or no more merge."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = self.ranks
        while len(parts) > stop:
            best, at = min((ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if best == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[part] for part in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self.made_of:
            data = self.token[token]
            self.made_of[token] = tuple(self.merged(data, 2)) if len(data) > 1 else None
        return self.made_of[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``; with no left token, whether merging can make ``right``.

        Merging is replayed backwards: the later merge of the two tokens is undone and the
        parts that then face each other are looked at.  They must not have been a better
        merge than the one just undone.
        """
        pair = (left, right)
        if len(self.pairs) > PAIR_LIMIT:
            self.pairs.clear()
        if left == NO_TOKEN:
            self.pairs[pair] = fit = self.merged(self.token[right]) == [right]
            return fit
        token, ranks, bound, fit = self.token, self.ranks, 1 << 60, True
        while True:
            if ranks.get(token[left] + token[right], 1 << 60) < bound:
                fit = False
                break
            one, two = self.halves(left), self.halves(right)
            if one and (not two or left > right):
                bound, left = left, one[1]
            elif two:
                bound, right = right + 1, two[0]
            else:
                break
        self.pairs[pair] = fit
        return fit

    def step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """The state after one more byte, the token that ends there, and whether all tokens so far are certain."""
        tail, starts = self.states[state]
        tail += bytes((byte,))
        still_open, ending = [], NO_TOKEN
        for start in starts:
            token = self.beginnings.get(tail[start[0]:])
            if token is not None:
                still_open.append(start)
                if ending == token == NO_TOKEN or ending != NO_TOKEN:
                    continue
                fit = self.pairs.get((start[1], token))
                if fit or fit is None and self.fits(start[1], token):
                    ending = token
        skip = still_open[0][0] if still_open else len(tail)
        still_open.append((len(tail), ending))
        if skip:
            tail, still_open = tail[skip:], [(start - skip, token) for start, token in still_open]
        self.next[state][byte] = found = (self.intern((tail, tuple(still_open))), ending, not tail)
        return found

    def encode(self, piece: bytes) -> bytes:
        """Tokens of one piece of text, as 32-bit integers."""
        if piece in self.ranks:
            return array("i", (self.ranks[piece],)).tobytes()
        if len(self.states) > STATE_LIMIT:
            self.reset()
        out, endings = array("i"), []
        state, edges = self.start, self.next
        for byte in piece:
            state, ending, certain = edges[state].get(byte) or self.step(state, byte)
            endings.append(ending)
            if certain:
                out.extend(self.read_back(endings))
                endings.clear()
        out.extend(self.read_back(endings))
        return out.tobytes()

    def read_back(self, endings: list[int]) -> list[int]:
        """The tokens that cover a run of bytes, from the token that ends at each byte."""
        at, out = len(endings), []
        while at:
            token = endings[at - 1]
            out.append(token)
            at -= len(self.token[token])
        return out[::-1]


class Encoder(dict):
    """Ids of whole texts; short pieces are remembered, up to a limit."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        super().__init__()
        self.transducer, self.split = Transducer(ranks), regex.compile(split).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        if len(piece) <= 32:
            if len(self) >= MEMO_LIMIT:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), dtype=np.int32)


class Decoder:
    """Text of streams of ids.

    Token bytes lie end to end in one array, from which a run of ids gathers its bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), dtype=np.uint8)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> str:
        """Characters are given out once complete: the incremental UTF-8 decoder keeps the
        bytes of a character that the next ids finish.  Other bytes become U+FFFD."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        out = [characters.decode(self.bytes_of(ids[i : i + step])) for i in range(0, len(ids), step)]
        return "".join(out) + characters.decode(b"", final=True)


def round_trip(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ids of each whole text, and the text decoded from them again.

    A null or empty text has no ids.  Rows are encoded one by one, so repeated rows repeat;
    other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_file)
        encoder, decoder = Encoder(ranks), Decoder(ranks)
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            texts = [decoder.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(texts, pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
