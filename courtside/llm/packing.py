"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. How
many pieces there are of each length is all that the packing depends on, so it
is planned on that histogram, which never has more entries than a sequence has
tokens, and the plan is then applied to the pieces in parallel.

The plan first fixes every small set of lengths that dominates all other ways
to fill a sequence around its longest piece (Martello and Toth's reduction),
which leaves a smaller instance, and fills the rest by best fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import batch_columns, release_memory, stored
from courtside.llm.running import running_total
from courtside.llm.text_arrays import text_chunks
from courtside.llm.tokens import piece_encoder


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = 2048,
                     key: str = "doc_id", text: str = "text", last: int = 0, with_ids: bool = True) -> DataFrame:
    """The token ids of every text, closed by the id ``last``, in pieces of at
    most ``sequence_tokens``.

    Returns ``key, piece`` (from 0)``, start`` (the text's tokens before it)``,
    length, ids_crc32`` and ``token_ids``, little-endian unsigned 32-bit.
    Without ``with_ids`` the ids are left out, and only their checksum shows
    them. Only texts longer than a sequence are cut, and only their last piece may be shorter.
    A null text counts as empty: its one piece is the closing id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        encoder = piece_encoder(shared.value)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                ids, begins = encoder.encode(chunk, last)
                sizes = np.diff(begins)
                pieces = -(-sizes // sequence_tokens)
                owner = np.repeat(np.arange(chunk.rows), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * sequence_tokens
                length = np.minimum(sizes[owner] - start, sequence_tokens)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                data = ids.astype("<u4").tobytes()
                checks = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                found = {
                    "key": batch.column(0).slice(chunk.first, chunk.rows).take(pa.array(owner)),
                    "piece": number.astype(np.int32), "start": start.astype(np.int64),
                    "length": length.astype(np.int64), "ids_crc32": np.array(checks, np.int64)}
                if with_ids:
                    found["token_ids"] = pa.Array.from_buffers(pa.binary(), len(owner), [
                        None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data)])
                yield batch_columns(found)
            release_memory()

    key_type = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(encode, f"key {key_type}, piece int, start long, length long, ids_crc32 long"
                                + ", token_ids binary" * with_ids)
            .withColumnRenamed("key", key))


@dataclass
class PackingPlan:
    """For each length, in which sequences its pieces go. Row ``i`` covers the
    pieces of ``length[i]`` ranked from ``rank[i]``: ``copies[i]`` of them go
    into each of the sequences from ``sequence[i]`` on, placed from
    ``offset[i]``. Rows ascend by length, then rank."""

    length: np.ndarray
    rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        code = (self.length << 44) | self.rank
        row = np.searchsorted(code, (length << 44) | rank, side="right") - 1
        nth = rank - self.rank[row]
        return (self.sequence[row] + nth // self.copies[row],
                self.offset[row] + nth % self.copies[row] * length)


def _dominating_set(counts: np.ndarray, capacity: int, longest: int) -> tuple[int, ...] | None:
    """The lengths that some best packing puts beside a ``longest`` piece, if
    a dominance rule proves them; () if nothing fits beside it."""
    left = capacity - longest
    if left and counts[left] - (left == longest) > 0:
        return (left,)
    others = counts.copy()
    others[longest] -= 1
    fitting = np.flatnonzero(others[:left + 1])
    if not len(fitting):
        return ()
    smallest = int(fitting[0])
    second = smallest if others[smallest] > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
    best = int(fitting[-1])
    if smallest + second > left:
        return (best,)  # only one piece fits: the longest
    third = sorted(np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3)).tolist())[:3]
    if len(third) < 3 or sum(third) > left:  # at most two fit: one that is as long as any two
        if best >= sum(_best_pair(others, left)):
            return (best,)
    return None


def _best_pair(counts: np.ndarray, left: int) -> tuple[int, ...]:
    """One or two lengths that leave least of ``left``; the longer first."""
    fitting = np.flatnonzero(counts[:left + 1])
    partner = fitting[np.maximum(np.searchsorted(fitting, left - fitting, side="right") - 1, 0)]
    valid = (partner + fitting <= left) & ((partner != fitting) | (counts[fitting] > 1))
    total = np.where(valid, partner + fitting, fitting)
    at = len(total) - 1 - int(np.argmax(total[::-1]))
    return (int(fitting[at]), int(partner[at])) if valid[at] else (int(fitting[at]),)


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan as few sequences of ``capacity`` as possible for ``counts`` pieces
    of each length (1 to ``capacity``)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    rank = np.zeros(capacity + 1, np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def use(lengths: list[int]) -> None:
        """Fill sequences with these lengths for as long as the pieces last."""
        nonlocal sequences
        distinct, copies = np.unique(lengths, return_counts=True)
        times = int((left[distinct] // copies).min())
        offset = 0
        for length, n in zip(distinct[::-1].tolist(), copies[::-1].tolist()):
            rows.append((length, int(rank[length]), n, sequences, offset))
            offset += length * n
            rank[length] += n * times
            left[length] -= n * times
        sequences += times

    for longest in range(capacity, 0, -1):
        while left[longest]:
            fixed = _dominating_set(left, capacity, longest)
            if fixed is None:
                break
            use([longest, *fixed])
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        chosen, space, rest = [longest], capacity - longest, left.copy()
        rest[longest] -= 1
        while rest[:space + 1].any():
            more = _best_pair(rest, space)
            chosen += more
            for length in more:
                rest[length] -= 1
                space -= length
        use(chosen)
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, sequences=sequences)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``tokenised_pieces``.

    Sequences are filled from offset 0 without gaps. Which of equally long
    pieces go together is drawn by a hash of their ``row_id``, which must be
    unique. ``pieces`` should be a stored table: it is read several times.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, sequence_tokens)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sequence, offset = shared.value.place(batch.column(1).to_numpy(), batch.column(2).to_numpy() - 1)
                yield batch_columns({"row_id": batch.column(0), "sequence_id": sequence, "offset": offset})

    slim = pieces.select("row_id", "length", F.xxhash64("row_id").alias("draw"), F.lit(1).alias("one"))
    ranked = running_total(slim, ["length"], "draw", "row_id", "one", "rank")
    placed = (ranked.select("row_id", "length", "rank")
              .mapInArrow(place, "row_id long, sequence_id long, offset long"))
    return pieces.join(placed, "row_id").drop("row_id")


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = 2048,
                   key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise every text and pack the pieces into sequences.

    The pieces are stored once. Readers who only need to know where each piece
    goes leave out the ids (``with_ids``) and have ``ids_crc32``, their CRC-32.
    Repeated rows are documents of their own.
    """
    pieces = tokenised_pieces(docs, tokenizer_json, sequence_tokens, key, text, with_ids=with_ids).withColumn(
        "row_id", F.monotonically_increasing_id())
    return pack_pieces(stored(pieces, "pieces"), sequence_tokens)
