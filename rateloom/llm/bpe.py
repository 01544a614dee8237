"""Byte-level BPE: encoding texts to token ids and decoding them.

A text is first cut into pieces by its characters' classes, without a regular
expression: classes are looked up for the whole text at once, and each cut
follows from the run a character belongs to.  A piece is then merged pair by
pair, lowest rank first; results are cached, as most pieces recur.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm.common import utf8

CACHED_PIECES = 700_000  # per Python worker; the cache starts anew beyond it

LONG_PIECE = 200  # bytes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points with the White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
#: What may follow an apostrophe as a piece of its own with it.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)],
                     np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str) -> np.ndarray:
    """Offsets at which the pieces of ``text`` start.

    A piece is a run of letters, of numbers, or of other visible characters,
    with one space before it if there is one; or an apostrophe with one of
    :data:`SUFFIXES`; or white space, up to the last of it that precedes a
    visible character.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    kind = _classes()[points]
    starts = np.ones(len(points) + 1, bool)
    starts[1:-1] = kind[1:] != kind[:-1]
    # The last white space before a visible character leaves its run; a plain
    # space joins what follows.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    starts[last] = True
    starts[last[points[last] == ord(" ")] + 1] = False

    quotes = np.flatnonzero((points[:-1] == ord("'")) & (kind[1:] == LETTER))
    if len(quotes):
        # Each character either starts a piece or continues the one before it.
        # Composed from the left, these steps give every character the start
        # of its piece: a running maximum.
        piece = np.maximum.accumulate(np.where(starts[:-1], np.arange(len(points)), 0))
        for quote in quotes[piece[quotes] == quotes].tolist():
            suffix = next((s for s in SUFFIXES if text.startswith(s, quote + 1)), None)
            if suffix:
                starts[quote + 1] = False
                starts[quote + 1 + len(suffix)] = True
    return np.flatnonzero(starts[:-1])


class Tokenizer(dict):
    """Ranks of byte sequences, and a cache from pieces to their ids as
    little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.coded = {rank: rank.to_bytes(4, "little") for rank in self.tokens}

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = b"".join([self.coded[i] for i in self.merge(piece.encode("utf-8", "replace"))])
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the adjacent pair of lowest rank is merged, the
        leftmost first, until no pair has a rank."""
        rank_of, token_of, none = self.ranks.get, self.tokens, len(self.ranks)
        if (whole := rank_of(piece)) is not None:
            return [whole]
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        ranks = [rank_of(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while ranks and (lowest := min(ranks)) != none:
            at = ranks.index(lowest)
            parts[at:at + 2] = (token_of[lowest],)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], none)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap of pairs and linked parts, in time that
        grows little faster than the piece."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        pairs = [(rank, i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                 if (rank := self.ranks.get(a + b)) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, left, pair = heapq.heappop(pairs)
            right = after[left]
            if not parts[left] or right == len(parts) or parts[left] + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[left], parts[right] = pair, b""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < len(parts):
                    joined = parts[i] + parts[after[i]]
                    if (rank := self.ranks.get(joined)) is not None:
                        heapq.heappush(pairs, (rank, i, joined))
        return [self.ranks[part] for part in parts if part]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``text``, and the offsets at which its pieces start."""
        starts = piece_starts(text)
        cuts = [*starts.tolist(), len(text)]
        ids = b"".join([self[text[a:b]] for a, b in zip(cuts, cuts[1:])])
        return np.frombuffer(ids, "<u4"), starts

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _share(spark: SparkSession, ranks_file: str | None):
    return spark.sparkContext.broadcast(Tokenizer(load_ranks(ranks_file or default_ranks_file())))


def encode(docs: DataFrame, ranks_file: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and
    ``piece_starts``, the character offsets of its pieces.  A null text has
    none.  Columns of these names are replaced."""
    tokenizer, kept = _share(docs.sparkSession, ranks_file), "encoded text"

    def run(texts: pa.Array) -> pa.Array:
        found = [tokenizer.value.encode(t.as_buffer().to_pybytes().decode("utf-8", "replace"))
                 for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[i].astype(np.int32) for x in found], pa.list_(pa.int32())) for i in (0, 1)],
            ["ids", "piece_starts"])

    udf = F.arrow_udf(run, "ids array<int>, piece_starts array<int>").asNondeterministic()
    new = {c: F.col(f"`{kept}`.{c}") for c in ("ids", "piece_starts")}
    return docs.withColumn(kept, udf(utf8(text))).withColumns(new).drop(kept)


def decode(encoded: DataFrame, ranks_file: str | None = None, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token ids stand for;
    null ids give no bytes.  A column of that name is replaced."""
    tokenizer = _share(encoded.sparkSession, ranks_file)

    def run(rows: pa.Array) -> pa.Array:
        return pa.array([tokenizer.value.decode(r.values.to_numpy()) if r.is_valid else b""
                         for r in rows], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(run, "binary")(ids))


def round_trip(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """One row per document: its number of tokens and the SHA-256 digests of
    its ids and of the bytes they decode to.  Ids are digested where they are
    made, so only digests leave the Python worker."""
    tokenizer, kept = _share(docs.sparkSession, ranks_file), "digests"

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids, _ = tokenizer.value.encode(text.as_buffer().to_pybytes().decode("utf-8", "replace"))
            rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(tokenizer.value.decode(ids)).hexdigest()))
        n, ids, decoded = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    udf = F.arrow_udf(run, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", udf.asNondeterministic()(utf8("text")).alias(kept)).select(
        "doc_id", f"{kept}.*")
