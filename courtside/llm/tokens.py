"""Token ids of whole text columns, with each distinct word encoded once.

Tokenizers that drop white space encode a text piece by piece: runs of letters
and runs of signs do not influence each other. A worker therefore keeps the
ids of the pieces that it has met and looks them up by hash, many thousands at
a time; only new pieces reach the tokenizer.

This holds for byte-pair tokenizers that normalise to lower case and close
every piece with an end-of-word token, ``</w>``.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from courtside.llm.text_arrays import TextChunk, find_words, lower_ascii, span_hashes

# Pieces kept per worker; beyond it, only those of the latest texts stay.
MAX_PIECES = 700_000

_LETTER, _SIGN = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
# An apostrophe can bind letters to it, "<" can open a special token, and
# characters beyond U+00FF can combine with their neighbours: words with any of
# them are encoded whole and as they are.
_BINDS = np.zeros(256, bool)
_BINDS[[0x27, 0x3C, 0xC2, *range(0xC4, 0x100)]] = True


def _simple_bytes(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to an ASCII letter or to one of U+00C0 to
    U+00FF, which are letters but for the two signs in between."""
    lead = data == 0xC3
    after = np.zeros(len(data), bool)
    after[1:] = lead[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return (_KIND[data] == _LETTER) | lead | after


class PieceEncoder:
    """Encodes chunks of text with one tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _keep(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        begins = np.cumsum(counts) - counts + len(self.ids)
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both, kind="stable")
        self.hashes = both[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], simple: np.ndarray) -> None:
        """Encode new pieces. Those of plain letters are one token run each,
        so they go through the tokenizer as one text."""
        text = b" ".join([p for p, s in zip(pieces, simple.tolist()) if s]).decode("utf-8")
        ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        self._keep(hashes[simple], ids, np.diff(ends, prepend=0))
        others = [p.decode("utf-8", "replace") for p, s in zip(pieces, simple.tolist()) if not s]
        if others:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            self._keep(hashes[~simple], np.array([i for own in encoded for i in own], np.uint32),
                       np.array([len(own) for own in encoded], np.int64))

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def _pieces(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the pieces, and the text with the letters of
        splittable words in lower case."""
        words = find_words(chunk)
        size = len(chunk.data)
        seen = np.concatenate([[0], np.cumsum(_BINDS[chunk.data])])
        whole = seen[words.ends] > seen[words.starts]
        edges = np.zeros(size + 1, np.int8)
        edges[words.starts[whole]] += 1
        edges[words.ends[whole]] -= 1
        kept = np.cumsum(edges[:-1], dtype=np.int8) > 0
        kind = np.where(kept, 0, _KIND[chunk.data])
        cut = np.zeros(size + 1, bool)
        cut[1:-1] = kind[1:] * kind[:-1] == _LETTER * _SIGN
        data = np.where(kept, chunk.data, lower_ascii(chunk.data))
        cut[chunk.offsets] = False
        ends = cut.copy()
        cut[words.starts] = True
        ends[words.ends] = True
        return np.flatnonzero(cut), np.flatnonzero(ends), data

    def encode(self, chunk: TextChunk, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each closed by ``last``, and
        the place where each text starts, plus the total."""
        starts, ends, data = self._pieces(chunk)
        hashes, first, which = np.unique(span_hashes(data, starts, ends),
                                         return_index=True, return_inverse=True)
        at, known = self._known(hashes)
        if not known.all():
            if len(self.hashes) + len(hashes) > MAX_PIECES:
                self._clear()
                known[:] = False
            new = first[~known]
            odd = np.concatenate([[0], np.cumsum(~_simple_bytes(data))])
            raw = data.tobytes()
            self._learn(hashes[~known], [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())],
                        odd[ends[new]] == odd[starts[new]])
            at, _ = self._known(hashes)
        counts = self.counts[at][which]
        total = np.concatenate([[0], np.cumsum(counts)])
        borders = np.searchsorted(starts, chunk.offsets)
        texts = total[borders] + np.arange(chunk.rows + 1)
        out = np.full(texts[-1], last, np.uint32)
        # each piece's ids sit one place further on for every text before it
        before = np.repeat(np.arange(chunk.rows), np.diff(borders))
        steps = np.arange(total[-1])
        out[steps + np.repeat(before, counts)] = self.ids[steps + np.repeat(self.begins[at][which] - total[:-1], counts)]
        return out, texts


_encoders: dict[int, PieceEncoder] = {}


def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    name = hash(tokenizer_json)
    if name not in _encoders:
        _encoders[name] = PieceEncoder(tokenizer_json)
    return _encoders[name]
