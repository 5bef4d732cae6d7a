"""Fast, exact subword ids for whole texts.

A byte-level BPE tokenizer never merges across the places where its pattern
splits a text. Texts are cut at the plainest of these places (before a space
that begins a word, around line breaks, before punctuation that follows a
letter; after a line break only if it stands alone, as the pattern splits longer
white space by what follows), each distinct chunk is encoded once by the ``tokenizers`` library,
and the ids of a text are gathered from that store. A text that holds one of the
tokenizer's added tokens, such as an end mark, is encoded whole.
"""

from __future__ import annotations

import os

import numpy as np

from tillstar.llm.text_arrays import span_hashes

STORED_CHUNKS = 1_500_000
_SLOT_BITS = 22

_byte = np.arange(256)
_SEEN = (_byte > 0x20) & (_byte < 0x7F)
_LETTER = ((_byte | 32) >= 97) & ((_byte | 32) <= 122) & (_byte < 128)
_POINT = _SEEN & ~_LETTER & ~((_byte >= 48) & (_byte <= 57)) & (_byte != 39)
#: Bytes that begin a visible character: no UTF-8 white space begins with the others kept here.
_BEGINS = _SEEN | ((_byte >= 0xC3) & (_byte < 0xE1)) | ((_byte > 0xE3) & (_byte < 0xF5))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's description, to hand to tasks; ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class ChunkEncoder:
    """Encodes batches of texts with one byte-level BPE tokenizer."""

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.keys = np.zeros(1 << 16, np.uint64)
        self.first = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.n, self.used = 0, 0
        self.others: dict[int, int] = {}

    @staticmethod
    def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Positions at which chunks begin, each document's first byte among them."""
        if not len(data):
            return np.zeros(0, np.int64)
        cut = np.zeros(len(data), bool)
        here, before = data[1:], data[:-1]
        seen = _SEEN[here]
        cut[1:-1] = (data[1:-1] == 0x20) & _BEGINS[data[2:]]
        cut[1:] |= (here == 0x0A) & _SEEN[before]
        cut[2:] |= _SEEN[data[:-2]] & (before[1:] == 0x0A) & seen[1:]
        cut[1:] |= _POINT[here] & _LETTER[before]
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(cut)

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), self.ids.dtype, int(sizes.sum()))
        n, used = self.n + len(found), self.used + len(flat)
        for name, need in (("keys", n), ("first", n), ("length", n), ("ids", used)):
            if need > len(getattr(self, name)):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, np.zeros(max(len(old), need - len(old)), old.dtype)]))
        self.keys[self.n:n], self.length[self.n:n] = hashes, sizes
        self.first[self.n:n] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used:used] = flat
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        rows = np.arange(self.n, n)
        free = self.slots[slots] < 0
        self.slots[slots[free]] = rows[free]
        late = self.slots[slots] != rows
        self.others.update(zip(hashes[late].tolist(), rows[late].tolist()))
        self.n, self.used = n, used

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = self.slots[hashes >> np.uint64(64 - _SLOT_BITS)].astype(np.int64)
        other = np.flatnonzero((rows < 0) | (self.keys[rows] != hashes))
        if len(other):
            get = self.others.get
            rows[other] = np.fromiter((get(h, -1) for h in hashes[other].tolist()), np.int64, len(other))
        return rows

    def _with_added_tokens(self, raw: bytes, bounds: np.ndarray) -> np.ndarray:
        """For each text, whether it holds an added token."""
        found = np.zeros(len(bounds) - 1, bool)
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(bounds, at, "right")) - 1
                inside = at + len(token) <= bounds[text + 1]
                found[text] |= inside
                at = raw.find(token, int(bounds[text + 1]) if inside else at + 1)
        return found

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's bounds among them."""
        raw = data.tobytes()
        whole = self._with_added_tokens(raw, bounds)
        if not whole.any():
            return self._encode_chunks(data, bounds)
        sizes = np.diff(bounds)
        ids, ends = self._encode_chunks(data[np.repeat(~whole, sizes)], np.concatenate([[0], np.cumsum(sizes[~whole])]))
        texts = [raw[bounds[k]:bounds[k + 1]].decode("utf-8") for k in np.flatnonzero(whole)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.zeros(len(whole), np.int64)
        lengths[~whole], lengths[whole] = np.diff(ends), [len(x) for x in found]
        every, from_whole = np.zeros(lengths.sum(), self.ids.dtype), np.repeat(whole, lengths)
        every[~from_whole], every[from_whole] = ids, np.concatenate(found)
        return every, np.concatenate([[0], np.cumsum(lengths)])

    def _encode_chunks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        if self.n > STORED_CHUNKS:
            self._clear()
        starts = self.cuts(data, bounds)
        if not len(starts):
            return np.zeros(0, self.ids.dtype), np.zeros(len(bounds), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        rows = self._rows(hashes)
        new = np.flatnonzero(rows < 0)
        if len(new):
            fresh, one = np.unique(hashes[new], return_index=True)
            raw = data.tobytes()
            self._add(fresh, [raw[a:b].decode("utf-8") for a, b in zip(starts[new[one]].tolist(), ends[new[one]].tolist())])
            rows[new] = self._rows(hashes[new])
        sizes = self.length[rows].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.first[rows] - total[:-1], sizes) + np.arange(total[-1])
        return self.ids[places], total[np.searchsorted(starts, bounds)]


_encoders: dict[int, ChunkEncoder] = {}


def encoder(description: str) -> ChunkEncoder:
    """One encoder for each worker process and tokenizer."""
    key = hash(description)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(description)
    return _encoders[key]
