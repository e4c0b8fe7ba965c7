"""An adaptive range coder for token ids, with predictions of order 0 to 2 mixed.

A block of ids is cut into stripes of equal length that share one model.  Each
step codes one id of every stripe, as vectors, and then teaches the model all of
them; so the work for an id is a few vector operations, not a Python loop.

The model holds id frequencies (order 0) and, for the last id (order 1) and the
last two (order 2), the id that followed them before with a confidence.  How
often such guesses come true at each confidence sets the weights of the mixture
``f(x) = frequency(x) + w1 [x is guess 1] + w2 [x is guess 2]``.  All of it is
whole-number arithmetic, so every machine decodes alike.
"""

from __future__ import annotations

import numpy as np

MAX_STRIPES = 16384
IDS_PER_STRIPE = 64
GAIN, MOST_FREQUENCY = 32, 1 << 22
PAIR_BITS = 18
LEVELS = 8
# A guess weighs at most so many times as much as all frequencies together.
MOST_ODDS = 100
WORD, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


class _Guesses:
    """For each context the id that followed it, with a confidence from 0 (none yet) to LEVELS - 1."""

    def __init__(self, contexts: int):
        self.id, self.level = np.full(contexts, -1, np.int32), np.zeros(contexts, np.int8)

    def learn(self, context, guess, level, right, ids) -> None:
        kept = right | (level > 1)
        self.id[context] = np.where(kept, guess, ids)
        self.level[context] = np.where(right, np.minimum(level + 1, LEVELS - 1), np.where(kept, level >> 1, 1))


class _Model:
    def __init__(self, alphabet: int, stripes: int):
        self.alphabet = alphabet
        self.frequency = np.ones(alphabet, np.int32)
        self.below = np.arange(alphabet + 1, dtype=np.int32)
        self.one, self.two = _Guesses(alphabet), _Guesses(1 << PAIR_BITS)
        self.outcomes = np.tile(np.array([1, 1, 2]), (LEVELS * LEVELS, 1))
        self.last = self.before = np.zeros(stripes, np.int64)

    def predict(self, n: int) -> None:
        """Set the mixture for the next id of the first ``n`` stripes."""
        self.context_1 = self.last[:n]
        self.context_2 = (self.before[:n] * 40503 ^ self.last[:n] * 9973) & ((1 << PAIR_BITS) - 1)
        self.guess_1, self.level_1 = self.one.id.take(self.context_1), self.one.level.take(self.context_1)
        self.guess_2, self.level_2 = self.two.id.take(self.context_2), self.two.level.take(self.context_2)
        total = int(self.below[-1])
        odds = np.minimum(total * self.outcomes[:, :2] // self.outcomes[:, 2:], total * MOST_ODDS).astype(np.int32)
        odds[:LEVELS, 0] = odds[::LEVELS, 1] = 0  # without a guess there is none to weigh
        self.levels = self.level_2.astype(np.int64) * LEVELS + self.level_1
        self.weight_2, self.weight_1 = odds[:, 0].take(self.levels), odds[:, 1].take(self.levels)
        self.total = total + self.weight_1 + self.weight_2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' shares of ``total``."""
        start = self.below.take(ids) + self.weight_1 * (self.guess_1 < ids) + self.weight_2 * (self.guess_2 < ids)
        size = self.frequency.take(ids) + self.weight_1 * (self.guess_1 == ids) + self.weight_2 * (self.guess_2 == ids)
        return start, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the values."""
        left, guessed = value, []
        for guess, weight in ((self.guess_1, self.weight_1), (self.guess_2, self.weight_2)):
            start, size = self.interval(np.maximum(guess, 0))
            after = value >= start + size
            guessed.append((weight > 0) & (value >= start) & ~after)
            left = left - weight * after
        ids = np.where(guessed[1], self.guess_2, self.guess_1).astype(np.int64)
        rest = np.flatnonzero(~(guessed[0] | guessed[1]))
        ids[rest] = self._search(left[rest])
        return ids

    def _search(self, value: np.ndarray) -> np.ndarray:
        """The last id below whose share no more than the value lies: a binary search of all values at once."""
        bits = self.alphabet.bit_length()
        below = np.full(1 << bits, np.iinfo(np.int32).max, np.int32)
        below[:self.alphabet] = self.below[:-1]
        found = np.zeros(len(value), np.int64)
        for bit in reversed(range(bits)):
            found += (below.take(found + (1 << bit)) <= value).astype(np.int64) << bit
        return found

    def learn(self, ids: np.ndarray) -> None:
        right_2, right_1 = self.guess_2 == ids, self.guess_1 == ids
        outcome = np.where(right_2, 0, np.where(right_1, 1, 2))
        self.outcomes += np.bincount(self.levels * 3 + outcome, minlength=3 * len(self.outcomes)).reshape(-1, 3)
        self.one.learn(self.context_1, self.guess_1, self.level_1, right_1, ids)
        self.two.learn(self.context_2, self.guess_2, self.level_2, right_2, ids)
        self.frequency += (GAIN * np.bincount(ids, minlength=self.alphabet)).astype(np.int32)
        np.cumsum(self.frequency, out=self.below[1:])
        if self.below[-1] > MOST_FREQUENCY:
            self.frequency = (self.frequency + 1) >> 1
            np.cumsum(self.frequency, out=self.below[1:])
        self.before, self.last = self.last[:len(ids)], ids


class _Interval:
    """The coder's interval of each stripe; it never spans a carry into words already written."""

    def __init__(self, stripes: int):
        self.low, self.size = np.zeros(stripes, np.uint64), np.full(stripes, 2**64 - 1, np.uint64)

    def narrow(self, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Take the given shares; returns the stripes whose highest word is now settled."""
        n = len(start)
        unit = self.size[:n] // total.astype(np.uint64)
        self.low[:n] += unit * start.astype(np.uint64)
        self.size[:n] = unit * size.astype(np.uint64)
        return np.flatnonzero(self.size[:n] <= LOW)

    def shift(self, stripes: np.ndarray) -> np.ndarray:
        """Drop the settled words of the stripes and return them."""
        low, size = self.low[stripes], self.size[stripes]
        crosses = (low ^ (low + size)) >> WORD != 0
        size = np.where(crosses, (~low + np.uint64(1)) & LOW, size)
        self.low[stripes], self.size[stripes] = low << WORD, size << WORD
        return low >> WORD


def _shape(n: int) -> tuple[int, int]:
    """Number of stripes and their length for ``n`` ids; the last stripes may be one shorter."""
    stripes = max(1, min(MAX_STRIPES, n // IDS_PER_STRIPE))
    return stripes, -(-n // stripes)


def _to_steps(ids: np.ndarray) -> np.ndarray:
    """A row for each step, with the ids of all stripes; longer stripes come first, and shorter ones end in a 0."""
    stripes, length = _shape(len(ids))
    longer = len(ids) % stripes or stripes
    steps = np.zeros((length, stripes), np.int64)
    steps[:, :longer] = ids[:longer * length].reshape(longer, length).T
    steps[:length - 1, longer:] = ids[longer * length:].reshape(stripes - longer, length - 1).T
    return steps


def _from_steps(steps: np.ndarray, longer: int) -> np.ndarray:
    return np.concatenate([steps[:, :longer].T.ravel(), steps[:-1, longer:].T.ravel()])


def encode(ids: np.ndarray, alphabet: int) -> bytes:
    """The ids, all below ``alphabet``, as bytes that :func:`decode` reads."""
    if not len(ids):
        return b""
    stripes, length = _shape(len(ids))
    full = len(ids) % stripes or stripes
    model, interval, written = _Model(alphabet, stripes), _Interval(stripes), []
    for step, now in enumerate(_to_steps(ids)):
        n = stripes if step < length - 1 else full
        now = now[:n]
        model.predict(n)
        settled = interval.narrow(*model.interval(now), model.total)
        written.append((settled, interval.shift(settled)))
        model.learn(now)
    last = (interval.low >> WORD) + ((interval.low & LOW) > 0)
    written.append((np.arange(stripes), last))
    stripe, words = (np.concatenate(x) for x in zip(*written, strict=True))
    sizes = np.bincount(stripe, minlength=stripes).astype("<u4")
    return sizes.tobytes() + words[np.argsort(stripe, kind="stable")].astype("<u4").tobytes()


def decode(content: bytes, n: int, alphabet: int) -> np.ndarray:
    """The ``n`` ids that were encoded."""
    if not n:
        return np.empty(0, np.int32)
    stripes, length = _shape(n)
    full = n % stripes or stripes
    steps = np.zeros((length, stripes), np.int32)
    sizes = np.frombuffer(content, "<u4", stripes).astype(np.int64)
    words = np.append(np.frombuffer(content, "<u4", offset=4 * stripes), 0).astype(np.uint64)
    ends, at = np.cumsum(sizes), np.cumsum(sizes) - sizes

    def following(which):
        word = np.where(at[which] < ends[which], words[np.minimum(at[which], len(words) - 1)], np.uint64(0))
        at[which] += 1
        return word

    every = np.arange(stripes)
    code = following(every) << WORD
    code |= following(every)
    model, interval = _Model(alphabet, stripes), _Interval(stripes)
    for step in range(length):
        now = stripes if step < length - 1 else full
        model.predict(now)
        unit = interval.size[:now] // model.total.astype(np.uint64)
        value = np.minimum(((code[:now] - interval.low[:now]) // unit).astype(np.int64), model.total - 1).astype(np.int32)
        found = model.find(value)
        settled = interval.narrow(*model.interval(found), model.total)
        interval.shift(settled)
        code[settled] = code[settled] << WORD | following(settled)
        steps[step, :now] = found
        model.learn(found)
    return _from_steps(steps, full)
