"""Compressing blocks of token ids by adaptive prediction and arithmetic coding.

Three predictions are mixed for every id: the id last seen after the two ids
before it (order 2), the one last seen after the id before it (order 1), and all
ids of the block by their frequency so far (order 0). How much each counts
follows from how often it has been right in the block, given how long the
context's prediction has held. A range coder then spends about -log2(p) bits on
an id of probability p.

Each block starts with fresh statistics and can be read by itself. It begins
with its number of ids, checksums and the ids that occur in it. Many blocks
are coded side by side, one id of each at a time, so that numpy has long arrays
to work on.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEADER = struct.Struct("<5I")  # ids, their CRC-32, distinct ids, bytes of the list of distinct ids, CRC-32 of these four
#: Order 0 shares out 2**16 places, the mixture 2**8 times as many.
_PLACES, _SHARES = 16, 8
_SEEN = 32  # weight of an occurrence in order 0, against 1 for an id not seen yet
#: Order 0 frequencies are updated after this many ids, and then whenever the block has grown by a quarter.
_RENEW = 64
_SLOTS = 12  # bits of the table of order 2 contexts
#: How often a prediction has been right is kept in 4096ths, of which 240 in 256 are counted; one id moves it by a 32nd.
_SURE, _MOST, _PACE = 4096, 240, 5
_TOTAL, _32 = np.uint64(_PLACES + _SHARES), np.uint64(32)
_WORD = np.uint64(1 << 32)


def _below(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All bits set where a < b, else none: a mask is faster to use than a boolean."""
    return (a - b) >> 63


class _Mixture:
    """The predictions for a group of blocks; the ones still going on are the first m."""

    def __init__(self, distinct: np.ndarray):
        n, self.width = len(distinct), int(distinct.max()) + 1
        self.counts = (np.arange(self.width - 1) < distinct[:, None]).astype(np.int64)
        self.cells, self.rows = np.arange(n) * (self.width - 1), np.arange(n) * self.width
        self.slots, self.states, self.bases = np.arange(n) << _SLOTS, np.arange(n) * 16, np.arange(n) << _PLACES
        self.after1 = np.zeros(n * self.width, np.int64)  # id * 4 + how often it has been right, at most 3
        self.after2 = np.zeros(n << _SLOTS, np.int64)
        self.right1, self.right2 = (np.full(n * 16, _SURE // 4) for _ in range(2))
        self.before = self.last = np.zeros(n, np.int64)
        self.recent: list[np.ndarray] = []
        self.seen = 0
        self._renew()

    def _renew(self) -> None:
        for ids in self.recent:
            self.counts.ravel()[self.cells[: len(ids)] + ids] += _SEEN
        self.seen += len(self.recent)
        self.recent = []
        # Each id of the block gets a place, and a part of the others by its frequency.
        sums, one = np.cumsum(self.counts, axis=1), np.cumsum(self.counts > 0, axis=1)
        below = np.zeros((len(sums), self.width), np.int64)
        below[:, 1:] = sums * ((1 << _PLACES) - one[:, -1:]) // sums[:, -1:] + one
        self.below = (below + self.bases[:, None]).ravel()  # ascends over all blocks

    def predict(self, m: int) -> None:
        """Prepares the next id of the first m blocks."""
        if len(self.recent) >= max(_RENEW, self.seen // 4):
            self._renew()
        last = self.last[:m]
        self.at1 = self.rows[:m] + last
        self.at2 = self.slots[:m] + ((self.before[:m] * 40503 + last * 10007) & (1 << _SLOTS) - 1)
        one, two = self.after1.take(self.at1), self.after2.take(self.at2)
        self.id1, self.id2, self.held1, self.held2 = one >> 2, two >> 2, one & 3, two & 3
        self.state = self.states[:m] + self.held2 * 4 + self.held1
        self.sure1, self.sure2 = self.right1.take(self.state), self.right2.take(self.state)
        share1, share2 = self.sure1 * _MOST >> 12, self.sure2 * _MOST >> 12
        self.share0 = (1 << _SHARES) - share2 - share1
        self.mass1, self.mass2 = share1 << _PLACES, share2 << _PLACES

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of all places begin, and their widths."""
        at = self.rows[: len(ids)] + ids
        below = self.below.take(at)
        width = self.share0 * (self.below.take(at + 1) - below)
        start = self.share0 * (below - self.bases[: len(ids)])
        start += self.mass2 & _below(self.id2, ids)
        start += self.mass1 & _below(self.id1, ids)
        self.same2, self.same1 = _below(self.id2 ^ ids, 1), _below(self.id1 ^ ids, 1)
        width += self.mass2 & self.same2
        width += self.mass1 & self.same1
        return start, width

    def find(self, places: np.ndarray) -> np.ndarray:
        """The ids whose parts hold these places."""
        m = len(places)
        (start2, width2), (start1, width1) = self.interval(self.id2), self.interval(self.id1)
        until2, until1 = _below(places, start2 + width2), _below(places, start1 + width1)
        rest = (places - (self.mass2 & ~until2) - (self.mass1 & ~until1)) / self.share0
        rest = np.minimum(rest.astype(np.int64), (1 << _PLACES) - 1) + self.bases[:m]
        found = self.below[: m * self.width].searchsorted(rest, side="right") - 1 - self.rows[:m]
        in1, in2 = until1 & ~_below(places, start1), until2 & ~_below(places, start2)
        found = found & ~in1 | self.id1 & in1
        return found & ~in2 | self.id2 & in2

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the next ids, those last given to interval()."""
        same2, same1 = self.same2, self.same1
        self.right2[self.state] = self.sure2 + (((same2 & _SURE) - self.sure2) >> _PACE)
        self.right1[self.state] = self.sure1 + (((same1 & ~same2 & _SURE) - self.sure1) >> _PACE)
        known = ids << 2
        self.after1[self.at1] = known + (np.minimum(self.held1 + 1, 3) & same1)
        self.after2[self.at2] = known + (np.minimum(self.held2 + 1, 3) & same2)
        self.before, self.last = self.last, ids
        self.recent.append(ids)


def _settled(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The blocks whose highest 32 bits are ready; shortens ranges that have become too small."""
    ready = (low ^ (low + size)) < _WORD
    small = (size < _WORD) & ~ready
    if small.any():
        size[small] = (~low[small] + np.uint64(1)) & (_WORD - np.uint64(1))
        ready |= small
    return np.flatnonzero(ready)


def _header(*numbers: int) -> bytes:
    return _HEADER.pack(*numbers, zlib.crc32(struct.pack("<4I", *numbers)))


def _read_header(block: bytes) -> tuple[int, ...]:
    """The header's numbers, checked before anything is done as often as they say."""
    if len(block) < _HEADER.size or _header(*(numbers := _HEADER.unpack_from(block)[:4])) != block[: _HEADER.size]:
        raise ValueError("a block's header is damaged")
    return numbers


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of ids (unsigned 32-bit numbers, at least one) as bytes."""
    if not blocks:
        return []
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([len(blocks[i]) for i in order])
    ids = np.zeros((lengths[0], len(order)), np.int64)
    known = []
    for k, i in enumerate(order):
        distinct, ids[: lengths[k], k] = np.unique(blocks[i], return_inverse=True)
        known.append(distinct)
    mixture = _Mixture(np.array([len(d) for d in known]))
    low, size = np.zeros(len(order), np.uint64), np.full(len(order), (1 << 64) - 1, np.uint64)
    out, written = np.zeros((len(order), int(lengths[0]) + 4), np.uint32), np.zeros(len(order), np.int64)
    for t, m in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()):
        mixture.predict(m)
        start, width = mixture.interval(ids[t, :m])
        low_, size_ = low[:m], size[:m]
        size_ >>= _TOTAL
        low_ += start.view(np.uint64) * size_
        size_ *= width.view(np.uint64)
        while len(at := _settled(low_, size_)):
            out[at, written[at]] = low_[at] >> _32
            written[at] += 1
            low_[at] <<= _32
            size_[at] <<= _32
        mixture.learn(ids[t, :m])
    for _ in range(2):
        out[np.arange(len(order)), written] = low >> _32
        written += 1
        low <<= _32
    found = [b""] * len(order)
    for k, i in enumerate(order):
        listed = zlib.compress(np.diff(known[k].astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes())
        crc = zlib.crc32(np.asarray(blocks[i], "<u4").tobytes())
        found[i] = _header(int(lengths[k]), crc, len(known[k]), len(listed)) + listed + out[k, : written[k]].astype("<u4").tobytes()
    return found


def decode_blocks(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; raises ValueError if a block is damaged."""
    if not blocks:
        return []
    heads = [_read_header(b) for b in blocks]
    order = sorted(range(len(blocks)), key=lambda i: -heads[i][0])
    lengths = np.array([heads[i][0] for i in order])
    known, data = [], []
    for i in order:
        n, size = heads[i][2:]
        try:
            steps = np.frombuffer(zlib.decompress(blocks[i][_HEADER.size : _HEADER.size + size]), np.uint8).reshape(4, n)
        except (zlib.error, ValueError) as error:
            raise ValueError("a block's list of ids is damaged") from error
        known.append(np.cumsum(np.ascontiguousarray(steps.T).view("<u4").ravel(), dtype=np.uint32))
        if (len(blocks[i]) - _HEADER.size - size) % 4:
            raise ValueError("a block is cut off")
        data.append(np.frombuffer(blocks[i][_HEADER.size + size :], "<u4"))
    words = np.zeros((len(order), max(map(len, data)) + 8), np.uint64)
    for row, own in zip(words, data):
        row[: len(own)] = own
    mixture = _Mixture(np.array([len(k) for k in known]))
    low, size = np.zeros(len(order), np.uint64), np.full(len(order), (1 << 64) - 1, np.uint64)
    code = words[:, 0] << _32 | words[:, 1]
    read, last = np.full(len(order), 2), words.shape[1] - 1
    ids = np.zeros((lengths[0], len(order)), np.int64)
    for t, m in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()):
        mixture.predict(m)
        low_, size_, code_ = low[:m], size[:m], code[:m]
        size_ >>= _TOTAL
        places = np.minimum((code_ - low_) // size_, np.uint64((1 << _PLACES + _SHARES) - 1))
        ids[t, :m] = mixture.find(places.view(np.int64))
        start, width = mixture.interval(ids[t, :m])
        low_ += start.view(np.uint64) * size_
        size_ *= width.view(np.uint64)
        while len(at := _settled(low_, size_)):
            code_[at] = code_[at] << _32 | words[at, np.minimum(read[at], last)]
            read[at] += 1
            low_[at] <<= _32
            size_[at] <<= _32
        mixture.learn(ids[t, :m])
    found: list = [None] * len(order)
    for k, i in enumerate(order):
        found[i] = known[k][np.minimum(ids[: lengths[k], k], len(known[k]) - 1)]
        if zlib.crc32(found[i].astype("<u4").tobytes()) != heads[i][1]:
            raise ValueError("a block's ids do not match their checksum")
    return found
