"""User-configurable flags and thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class SignalRules:
    """Enable flags and thresholds for the buy rules. Momentum is in percent and volatility in price units."""

    enabled: bool = True
    golden_cross: bool = True
    momentum_surge: bool = True
    oversold_bounce: bool = True
    low_vol_uptrend: bool = True
    surge_min_momentum: float = 3.0
    uptrend_min_momentum: float = 1.0
    uptrend_max_volatility: float = 2.0


@dataclass(frozen=True)
class ScanSettings:
    """Forum scan settings: lookback window, trending and promotion thresholds, and communities (default: all)."""

    lookback_hours: int = 24
    min_mentions: int = 2
    promote_top: int = 5
    promote_min_mentions: int = 10
    communities: Sequence[str] | None = None


@dataclass(frozen=True)
class DigestSettings:
    """Row limits for the digest's top movers and trending tickers."""

    top_movers: int = 10
    top_trending: int = 10


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and micro-batch settings. Without an ``interval``, the stream stops after processing available files.

    Tables without a date are partitioned into ``key_buckets`` buckets. A batch reads only the buckets for its keys.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    key_buckets: int = 16
