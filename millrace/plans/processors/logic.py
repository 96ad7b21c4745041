"""The shop's custom fold and stateful processor, which also serve as reference implementations."""

import math
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from millrace.functions.times import HOUR, millis
from millrace.operators.folds import Fold, State
from millrace.streaming.processor import Chunk, KeyContext, Processor

# Weights within a block reach 2^512, which is safe for magnitudes from 2^-400 to 2^400.
_BLOCK_SIZE = 512
_MAX_EXPONENT = 400

# Below this size, a plain Python loop is faster than NumPy.
_SMALL_CHUNK_THRESHOLD = 64


def _add_prices(state: State, chunk: pa.Array) -> State:
    """Fold a chunk of prices into the state, bit-identical to adding them sequentially."""
    n_orders, total, smoothed_price = state
    prices = chunk.to_numpy()
    for start in range(0, len(prices), _BLOCK_SIZE):
        total, smoothed_price = _add_block(
            total, smoothed_price, prices[start : start + _BLOCK_SIZE]
        )
    return n_orders + len(prices), total, smoothed_price


def _add_block(
    total: float, smoothed: float, prices: np.ndarray
) -> tuple[float, float]:
    if (
        len(prices) < _SMALL_CHUNK_THRESHOLD
        or abs(np.frexp(np.append(prices, smoothed))[1]).max() > _MAX_EXPONENT
    ):
        for price in prices.tolist():
            total = total + price
            smoothed = (smoothed + price) / 2
        return total, smoothed
    # Scaling by two is exact, so doubling each successive weight can replace the per-step halving.
    weighted_sum = np.append(
        smoothed, np.ldexp(prices, np.arange(len(prices)))
    ).cumsum()[-1]
    return float(np.append(total, prices).cumsum()[-1]), math.ldexp(
        weighted_sum, -len(prices)
    )


# Order count, total and exponential moving average of the price (alpha = 0.5).
PRICE_TREND = Fold(
    start=(0, 0.0, 0.0),
    step=_add_prices,
    by_chunk=True,
    state_type=(
        StructType()
        .add("n_orders", LongType())
        .add("total", DoubleType())
        .add("smoothed_price", DoubleType())
    ),
)


@dataclass(frozen=True)
class OrderBundler(Processor):
    """Aggregate each key's prices into bundles, emitted at `max_orders` or after `max_wait`."""

    max_orders: int = 3
    max_wait: timedelta = HOUR

    state_type = (
        StructType()
        .add("first_seq", LongType())
        .add("n_orders", LongType())
        .add("total", DoubleType())
    )
    output_type = StructType([*state_type, StructField("reason", StringType())])

    def on_chunk(self, chunk: Chunk, start: int, context: KeyContext) -> int:
        if context.state is None:
            context.state = (chunk.seq[start], 0, 0.0)
            context.timers.add(chunk.stream_time_ms[start] + millis(self.max_wait))
        first_seq, n_orders, total = context.state
        capacity_end = start + self.max_orders - n_orders
        end = min(capacity_end, chunk.end_by(min(context.timers), start))
        context.state = (
            first_seq,
            n_orders + end - start,
            sum(chunk.payload[start:end], total),
        )
        if end == capacity_end:
            self._close(context, "full")
        return end

    def on_timer(self, due_ms: int, context: KeyContext) -> None:
        self._close(context, "timer")

    def _close(self, context: KeyContext, reason: str) -> None:
        context.emit(*context.state, reason)
        context.state = None
        context.timers.clear()
