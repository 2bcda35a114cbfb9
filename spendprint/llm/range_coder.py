"""An adaptive, context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids that are coded in lockstep, so each NumPy call is
vectorized over thousands of ids. Each lane has its own range coder. All lanes share one model,
which is reset for every block and updated after every step. The decoder replays the same updates,
so no model state is stored.

Block layout, with all integers little-endian:

==========  ===============================================================================
header      magic, number of ids, CRC-32 of the ids as 32-bit integers, alphabet byte size
alphabet    a zlib-compressed bitmap of the ids that occur
digits      the coders' 32-bit digits, in the order the decoder reads them
checksum    CRC-32 of all preceding bytes
==========  ===============================================================================
"""

import struct
import zlib

import numpy as np

MAX_ID = (1 << 20) - 1

_MAGIC = b"TKR1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")

# Flushing a lane costs up to 8 bytes, about 1% of the encoded size of 512 ids.
_LANE_IDS = 512
_MAX_LANES = 4096

_DIGIT_BITS = 32
_FULL_RANGE = (1 << 64) - 1
_WEIGHT_BITS = 8
_PAIR_SLOTS = 1 << 18
_PAIR_HASH_MULTIPLIER = 40_503
# Each of the two predictors has a confidence from 0 to 3, and they either agree or disagree.
_NUM_MIXING_CONTEXTS = 4 * 4 * 2
_WEIGHT_UPDATE_INTERVAL = 16
_COUNT_UPDATE_INTERVAL = 128


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to `MAX_ID` into an independently decodable block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if ids.max(initial=0) > MAX_ID:
        raise ValueError(f"token ids must lie between 0 and {MAX_ID}")
    is_present = np.bincount(ids) > 0
    bitmap = zlib.compress(np.packbits(is_present))
    body = _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids), len(bitmap)) + bitmap
    if len(ids):
        num_lanes, num_steps = _compute_lane_shape(len(ids))
        symbols = np.zeros(num_lanes * num_steps, np.int32)
        symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
        body += _encode(
            symbols.reshape(num_lanes, num_steps).T, int(is_present.sum())
        ).tobytes()
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's ids. Raises `CorruptBlockError` if the magic or either checksum is wrong."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, num_ids, ids_checksum, bitmap_size = _HEADER.unpack_from(body)
    bitmap = zlib.decompress(body[_HEADER.size : _HEADER.size + bitmap_size])
    ids = alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(bitmap, np.uint8))
    ).astype("<u4")
    if num_ids:
        digits = np.frombuffer(body[_HEADER.size + bitmap_size :], "<u4")
        ids = alphabet.take(
            _decode(digits, len(alphabet), *_compute_lane_shape(num_ids))
        ).T.ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


class _ContextPredictor:
    """Tracks the predicted next symbol and a confidence from 0 to 3 for each context.

    A hit increments the confidence and a miss decrements it. A miss at zero confidence replaces the
    prediction. If several lanes update the same context in one step, the last write wins.
    """

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.symbol, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, symbols: np.ndarray) -> None:
        missed = symbols != self.symbol
        entries = self._entries + (~missed & (self.confidence < 3)) - missed
        entries += (missed & (self.confidence == 0)) * ((symbols << 2) - entries)
        self._table[self._contexts] = entries


class _MixtureModel:
    """Models each lane's next-symbol distribution as integer frequencies out of ``1 << bits``.

    The distribution is a weighted sum of three models: symbol frequencies so far (order 0), a
    prediction from the last symbol (order 1) and a prediction from the last two (order 2). Weights
    are learned per mixing context from each order's contribution to the observed symbols.
    All arithmetic uses integers, so every machine computes the same intervals.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._count_bits = min(alphabet_size.bit_length() + 4, 22)
        self.bits = self._count_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._uncounted = []
        self._credits = np.zeros((3, _NUM_MIXING_CONTEXTS), np.int64)
        self._first = _ContextPredictor(alphabet_size)
        self._second = _ContextPredictor(_PAIR_SLOTS)
        self._last = np.zeros(num_lanes, np.intp)
        self._steps = 0
        self._scale_counts()
        self._scale_weights()
        self._predict(self._last)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the coding interval for each lane's symbol."""
        self._symbols, self._places = symbols, symbols.astype(np.intp)
        self._shares = (
            self._weight * self._frequencies.take(self._places),
            self._first_mass * (self._first.symbol == symbols),
            self._second_mass * (self._second.symbol == symbols),
        )
        start = self._weight * self._starts.take(self._places)
        start += self._first_mass * (self._first.symbol < symbols)
        start += self._second_mass * (self._second.symbol < symbols)
        width = self._shares[0] + self._shares[1] + self._shares[2]
        return start.astype(np.uint64), width.astype(np.uint64)

    def symbol_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose coding interval contains each point."""
        if self._owners is None:
            self._owners = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        order1 = self._first.symbol
        order2 = self._second.symbol
        order1_start = self._weight * self._starts.take(order1) + self._second_mass * (
            order2 < order1
        )
        order2_start = self._weight * self._starts.take(order2) + self._first_mass * (
            order1 <= order2
        )
        # Subtracting the predictors' mass below a point maps it into its symbol's order-0 interval.
        mass_below = np.minimum(
            np.maximum(points, order1_start) - order1_start, self._first_mass
        )
        mass_below += np.minimum(
            np.maximum(points, order2_start) - order2_start, self._second_mass
        )
        return self._owners.take((points - mass_below) // self._weight)

    def advance(self) -> None:
        """Update the model with the symbols from the last `interval` call and predict the next."""
        self._steps += 1
        self._first.learn(self._symbols)
        self._second.learn(self._symbols)
        self._uncounted.append(self._places)
        is_power_of_two = self._steps.bit_count() == 1
        if is_power_of_two or self._steps % _WEIGHT_UPDATE_INTERVAL == 0:
            contributions = np.array(self._shares, np.int64)
            gains = (contributions << _WEIGHT_BITS) // contributions.sum(axis=0)
            for credits, gain in zip(self._credits, gains, strict=True):
                credits -= credits >> 2
                np.add.at(credits, self._situations, gain)
            self._scale_weights()
        if is_power_of_two or self._steps % _COUNT_UPDATE_INTERVAL == 0:
            while self._uncounted:
                np.add.at(self._counts, self._uncounted.pop(), 1)
            self._scale_counts()
        self._predict(self._places)

    def _predict(self, latest_symbols: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.look_up(latest_symbols)
        order2.look_up(
            (self._last * _PAIR_HASH_MULTIPLIER + latest_symbols) & (_PAIR_SLOTS - 1)
        )
        self._last = latest_symbols
        confidences = order1.confidence * 4 + order2.confidence
        self._situations = (confidences * 2 + (order1.symbol == order2.symbol)).astype(
            np.intp
        )
        self._weight, self._first_mass, self._second_mass = self._weights.take(
            self._situations, 1
        )

    def _scale_counts(self) -> None:
        remaining_mass = (1 << self._count_bits) - len(self._counts)
        self._frequencies = (
            1 + self._counts * remaining_mass // self._counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None

    def _scale_weights(self) -> None:
        # Keep weights nonzero so order 0 can code unpredicted symbols and the others can recover.
        total_weight = 1 << _WEIGHT_BITS
        credits = self._credits + total_weight * np.array([[8], [1], [1]])
        predictor_weights = 1 + credits[1:] * (total_weight - 3) // credits.sum(axis=0)
        weights = [
            total_weight - predictor_weights.sum(axis=0),
            *(predictor_weights << self._count_bits),
        ]
        self._weights = np.array(weights, np.int32)


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = min(-(-num_ids // _LANE_IDS), _MAX_LANES)
    return num_lanes, -(-num_ids // num_lanes)


def _encode(symbols_by_step: np.ndarray, alphabet_size: int) -> np.ndarray:
    all_lanes = np.arange(symbols_by_step.shape[1])
    model = _MixtureModel(alphabet_size, len(all_lanes))
    low, span = np.zeros(len(all_lanes), np.uint64), np.full(
        len(all_lanes), _FULL_RANGE, np.uint64
    )
    shifted_lanes, lower_bounds = [], []

    def renormalize(lanes: np.ndarray) -> None:
        shifted_lanes.append(lanes.astype(np.uint16))
        lower_bounds.append(low[lanes])
        low[lanes] = lower_bounds[-1] << _DIGIT_BITS
        span[lanes] <<= _DIGIT_BITS

    for symbols in np.ascontiguousarray(symbols_by_step):
        start, width = model.interval(symbols)
        span >>= model.bits
        low += span * start
        span *= width
        renormalize(np.flatnonzero(span < 1 << _DIGIT_BITS))
        model.advance()
    renormalize(all_lanes)
    renormalize(all_lanes)

    digit_lanes = np.concatenate(shifted_lanes)
    digits = _extract_digits_with_carry(
        np.concatenate(lower_bounds)[np.argsort(digit_lanes, kind="stable")]
    )
    # The decoder preloads two digits per lane, then reads one wherever the encoder emitted one.
    stream = np.empty(len(digits), "<u4")
    stream[np.argsort(np.roll(digit_lanes, 2 * len(all_lanes)), kind="stable")] = digits
    return stream


def _extract_digits_with_carry(lower_bounds: np.ndarray) -> np.ndarray:
    """Return each lower bound's top digit, propagating a carry where the next bound overflowed."""
    digits = (lower_bounds >> _DIGIT_BITS).astype(np.uint32)
    carry_indices = np.flatnonzero(lower_bounds[1:] < lower_bounds[:-1] << _DIGIT_BITS)
    while len(carry_indices):
        digits[carry_indices] += 1
        carry_indices = carry_indices[digits[carry_indices] == 0] - 1
    return digits


def _decode(
    digits: np.ndarray, alphabet_size: int, num_lanes: int, num_steps: int
) -> np.ndarray:
    model = _MixtureModel(alphabet_size, num_lanes)
    offset = 2 * num_lanes
    code = (
        digits[:num_lanes].astype(np.uint64) << _DIGIT_BITS | digits[num_lanes:offset]
    )
    span = np.full(num_lanes, _FULL_RANGE, np.uint64)
    decoded = np.empty((num_steps, num_lanes), np.int32)
    for symbols in decoded:
        span >>= model.bits
        symbols[:] = model.symbol_at((code // span).astype(np.int32))
        start, width = model.interval(symbols)
        code -= span * start
        span *= width
        refill_lanes = np.flatnonzero(span < 1 << _DIGIT_BITS)
        code[refill_lanes] = (
            code[refill_lanes] << _DIGIT_BITS
            | digits[offset : offset + len(refill_lanes)]
        )
        span[refill_lanes] <<= _DIGIT_BITS
        offset += len(refill_lanes)
        model.advance()
    return decoded
