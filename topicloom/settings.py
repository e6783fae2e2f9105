"""Configuration and defaults for a mining run."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

SAMPLE_SIZE = 10_000
# Capped because sample indices are generated in a single process before Spark looks them up.
MAX_SAMPLE_SIZE = 5_000_000
SAMPLE_SEED = 1234
MIN_MENTIONS = 2


@dataclass(frozen=True)
class Period:
    """An inclusive date range with ``yyyymmdd`` integer bounds."""

    first_day: int
    last_day: int

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise ValueError(
                f"the period starts on {self.first_day}, after its end on {self.last_day}"
            )

    def holds(self, date_col: str = "data_date") -> Column:
        """Return whether ``date_col`` is within the range. The value need not be a valid calendar date."""
        return col(date_col).between(self.first_day, self.last_day)


QUARTER = Period(20251001, 20251231)


@dataclass(frozen=True)
class Selection:
    """Criteria for the calls to mine. Without ``sample_size``, all calls in the period and language are used."""

    period: Period = QUARTER
    language: str = "English"
    sample_size: int | None = None
    seed: int = SAMPLE_SEED

    def __post_init__(self):
        if (
            self.sample_size is not None
            and not 1 <= self.sample_size <= MAX_SAMPLE_SIZE
        ):
            raise ValueError(
                f"a sample has 1 to {MAX_SAMPLE_SIZE} calls, not {self.sample_size}"
            )


@dataclass(frozen=True)
class ListRule:
    """The target size of the final list and the maximum mention threshold used to reach it."""

    size: int = 300
    max_threshold: int = 100

    def __post_init__(self):
        if self.size < 1 or self.max_threshold < 1:
            raise ValueError(f"list size and threshold must be positive: {self}")


@dataclass(frozen=True)
class MiningSettings:
    """Settings for a full mining run. ``run_id`` labels its saved tables and exports.

    If a phase's fraction of unanswered requests exceeds ``max_failure_rate``, the run aborts before overwriting
    anything with that phase's results. If no limit is set, failed requests are kept as error rows.
    """

    selection: Selection = Selection()
    min_mentions: int = MIN_MENTIONS
    list_rule: ListRule = ListRule()
    run_id: int = 1
    max_failure_rate: float | None = None


@dataclass(frozen=True)
class Phase:
    """A type of model request, with its key columns, attempt limit and output token limit."""

    name: str
    key: tuple[str, ...] = field(compare=False)
    max_attempts: int
    max_tokens: int

    @property
    def log(self) -> str:
        """The name of this phase's reply log table."""
        return f"{self.name}_replies"

    def keyed_by(self, *key_cols: str) -> "Phase":
        """Return a copy of this phase with different request key columns."""
        return replace(self, key=key_cols)

    def allows_attempt(self) -> Column:
        """Return whether a logged reply's ``attempt`` is between 1 and ``max_attempts``."""
        return col("attempt").between(1, self.max_attempts)


# The three model phases: extract a call's topics, group synonymous topics, and name each group.
TOPIC = Phase("topic", key=("contact_id",), max_attempts=3, max_tokens=1000)
GROUP = Phase("group", key=("run_id", "level1"), max_attempts=3, max_tokens=16384)
NAME = Phase(
    "name", key=("run_id", "lang", "index_group"), max_attempts=10, max_tokens=16384
)
PHASES = (TOPIC, GROUP, NAME)

# Parameters shared by all requests, and the language placeholder used in prompt templates.
TEMPERATURE = 0.0
INITIAL_SEED = 42
LANGUAGE_PLACEHOLDER = "//LANGUAGE//"


@dataclass(frozen=True)
class RetryDelays:
    """Retry delays for failed requests, in seconds. Throttled requests use exponential backoff."""

    first_back_off: int = 60
    growth: int = 3
    jitter: float = 0.1
    wait: int = 3
    longest: int | None = None
