"""Model parameters of the activity score.

The score of one observation starts at 0 and takes one step per event in time order:

    score = clamp(score + ((decay + session_points) + signal_points), lower, upper)

Two readings of the scoring rules are supported. ``corrected`` is the intended model.
``literal`` reproduces the behaviour of the first version of the scorer, quirks included:

* a missing gap to the previous event voids the whole observation (the score is NULL);
* a session start is measured from the session interval it opens (its gap is 0), and events
  after the customer's last session start get no session gap at all;
* tied timestamps multiply the trailing session count, and that count's 30-day window is
  open and almost one second wider at both ends;
* the minor weight tier overrides the main tier, and four minor names never match because
  that version's list fused them into two names.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

CORRECTED = "corrected"
LITERAL = "literal"
MODES = (CORRECTED, LITERAL)

# Action that marks the start of an app session.
SESSION_MARKER = "session_started"

# Session-delay bands as (exclusive upper edge, points), checked in this order; a delay at or
# above the last finite edge earns the last entry's points.
SESSION_DELAY_BANDS = (
    (-0.20, 5.0),
    (0.20, 0.0),
    (0.35, -5.0),
    (0.50, -7.5),
    (float("inf"), -10.0),
)

# In the literal reading, these minor-tier names weigh nothing: the first version's weight list
# lost two commas and fused each pair into the single name on the left, which weighs 2.
FUSED_MINOR_NAMES = {
    "insight_openlocal_use_case_selected": ("insight_open", "local_use_case_selected"),
    "product_selection_displayedspendings_tab_switched": (
        "product_selection_displayed",
        "spendings_tab_switched",
    ),
}
FUSED_NAME_WEIGHT = 2.0

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters of the scoring chain.

    ``bucket_seconds`` sets the time slice in which per-customer ordered work runs. A slice
    of one customer is the largest unit a single task ever holds, so a very active account
    is spread over many tasks. It must divide a day.

    ``count_repeats``: whether a repeated delivery of an event counts again. If not, rows that
    share an event_id count once.
    """

    mode: str = CORRECTED
    lower: float = -50.0
    upper: float = 50.0
    decay_per_day: float = 5.0
    session_marker: str = SESSION_MARKER
    session_window_days: int = 30
    lookback_days: int = 90
    bucket_seconds: int = 86_400
    count_repeats: bool = True
    slice_target_events: int = 50_000
    adaptive_slices: bool = True

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        if self.bucket_seconds <= 0 or 86_400 % self.bucket_seconds:
            raise ValueError("bucket_seconds must be a positive divisor of 86400")
        if self.lower > self.upper:
            raise ValueError("lower bound exceeds upper bound")

    @property
    def literal(self) -> bool:
        return self.mode == LITERAL

    @property
    def bucket_micros(self) -> int:
        return self.bucket_seconds * MICROS_PER_SECOND

    def with_mode(self, mode: str) -> "ScoringConfig":
        return replace(self, mode=mode)


DEFAULT = ScoringConfig()
