"""Trading strategy parameters and default job timestamps."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

# Coins pegged to the dollar, which never trend.
STABLECOINS = (
    "BUSD",
    "DAI",
    "GUSD",
    "PAX",
    "TUSD",
    "USDC",
    "USDD",
    "USDH",
    "USDJ",
    "USDP",
    "USDT",
)
# Symbol suffixes of leveraged tokens.
LEVERAGED_SUFFIXES = ("BULL", "BEAR")


@dataclass(frozen=True)
class Strategy:
    """All strategy thresholds. ``base`` is the pricing currency; the traded coin is called the quote."""

    base: str = "USDT"
    period: int = 900
    backfill_candles: int = 400

    # Moving average window sizes in candles, including the latest candle.
    short_rows: int = 6
    medium_rows: int = 31
    long_rows: int = 201

    # Production screen filters.
    stablecoins: tuple[str, ...] = STABLECOINS
    excluded_suffixes: tuple[str, ...] = LEVERAGED_SUFFIXES
    fresh_seconds: int = 1800
    min_price: float = 1e-6
    missing_slack: int = 5
    min_turnover: float = 6000.0
    max_volatility: float = 0.02

    # Research screen filter: minimum volume or turnover in the last 24 hours.
    min_daily_activity: float = 3000.0

    # Trading rules, as fractions of the price.
    stop_loss: float = 0.005
    max_entry_premium: float = 0.015
    stop_rise: float = 0.0025
    max_spread: float = 0.0025

    # How often stops are raised and the shortlist rebuilt, and how often trades are admitted from it.
    refresh_seconds: int = 300
    admission_seconds: int = 120

    def __post_init__(self):
        if not 0 < self.short_rows <= self.medium_rows <= self.long_rows:
            raise ValueError(
                "moving averages need 0 < short_rows <= medium_rows <= long_rows"
            )
        if min(self.period, self.refresh_seconds, self.admission_seconds) <= 0:
            raise ValueError(
                "period, refresh_seconds and admission_seconds must be positive"
            )
        if not 0 <= self.stop_loss < 1:
            raise ValueError("stop_loss is a fraction of the price, from 0 up to 1")

    @property
    def lookback(self) -> timedelta:
        """The time window for the completeness and minimum price checks."""
        return timedelta(seconds=self.period * (self.long_rows - 1))

    @property
    def min_candles(self) -> int:
        """The minimum number of candles in the lookback window to pass the completeness check."""
        return self.long_rows - self.missing_slack

    @property
    def freshness(self) -> timedelta:
        return timedelta(seconds=self.fresh_seconds)

    @property
    def stop_factor(self) -> float:
        """The trailing stop as a multiple of its reference price."""
        return 1 - self.stop_loss

    @property
    def entry_ceiling(self) -> float:
        """The maximum bid for entering a trade, as a multiple of its target."""
        return 1 + self.max_entry_premium

    @property
    def rise_factor(self) -> float:
        """The minimum multiplier applied to a stop per refresh."""
        return 1 + self.stop_rise


PRODUCTION = Strategy()
RESEARCH = Strategy(short_rows=11)

# Default job timestamps. Jobs never read the system clock, so every run is reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 5, 12, tzinfo=UTC)
DEFAULT_ADMISSION_AT = DEFAULT_AS_OF + timedelta(minutes=2)
DEFAULT_FIRST_REFRESH = DEFAULT_AS_OF + timedelta(minutes=5)
DEFAULT_RESTART_AT = DEFAULT_AS_OF + timedelta(minutes=30)
DEFAULT_ARCHIVE_CUTOFF = DEFAULT_AS_OF + timedelta(hours=1)
DEFAULT_LAST_REFRESH = DEFAULT_AS_OF + timedelta(hours=2)
DEFAULT_BOOK_AS_OF = DEFAULT_AS_OF - timedelta(days=1)
DEFAULT_TRAIN_UNTIL = DEFAULT_AS_OF.replace(hour=0)
