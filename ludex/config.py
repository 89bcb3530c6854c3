"""Default parameters of the scoring, filtering and report jobs.

All values are plain data so a job can be re-run with another configuration
by passing a modified copy (``dataclasses.replace``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Tags that raise a game's production complexity by 2 each.
HIGH_COMPLEXITY_TAGS = (
    "MMO", "Massively Multiplayer", "Open World", "Battle Royale",
    "Grand Strategy", "4X", "MMORPG", "Early Access", "Sandbox",
)
# Tags that raise complexity by 0.5 each.
MEDIUM_COMPLEXITY_TAGS = (
    "RPG", "Action RPG", "Survival", "Co-op", "Multiplayer", "Metroidvania",
    "Strategy", "Simulation", "Online Co-Op",
)
# Tags that lower complexity by 0.5 each.
LOW_COMPLEXITY_TAGS = (
    "Puzzle", "Visual Novel", "Platformer", "Casual", "Point & Click", "Arcade",
    "Runner", "Roguelite", "Card Game", "Tower Defense", "2D", "Pixel Graphics",
    "Hand-drawn", "Cute", "Anime", "Minimalist", "Relaxing", "Singleplayer",
)
# Adult tags; a game carrying any of them is never scored.
ADULT_TAGS = ("Sexual Content", "Nudity", "NSFW", "Hentai", "Eroge")

# Lower-case name fragments that mark a catalog app as a non-game
# (soundtracks, DLC, demos, tools ...). Matched as substrings.
EXCLUDED_NAME_TERMS = (
    "soundtrack", "ost", "dlc", "demo", "beta", "trailer", "pack", "bundle",
    "tool", "server", "dedicated", "playtest", "episode", "season pass",
)

# Price bands in display order: (label, inclusive upper bound in USD).
# The first band holds exactly 0; the last one has no upper bound.
PRICE_BANDS = (
    ("Free to Play", 0.0),
    ("Up to $5", 5.0),
    ("$5 - $10", 10.0),
    ("$10 - $20", 20.0),
    ("$20 - $40", 40.0),
    ("Over $40", None),
)


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters of the opportunity score."""

    min_price: float = 3.0
    min_reviews: int = 10
    revenue_factor: float = 0.35
    weight_revenue_per_review: float = 0.40
    weight_rating: float = 0.35
    weight_retention: float = 0.25
    base_complexity: float = 5.0
    high_weight: float = 2.0
    medium_weight: float = 0.5
    low_weight: float = -0.5
    complexity_floor: float = 1.0
    complexity_ceiling: float = 10.0
    high_tags: tuple = HIGH_COMPLEXITY_TAGS
    medium_tags: tuple = MEDIUM_COMPLEXITY_TAGS
    low_tags: tuple = LOW_COMPLEXITY_TAGS
    adult_tags: tuple = ADULT_TAGS
    scale_hi: float = 100.0


@dataclass(frozen=True)
class RankingFilter:
    """Widget values of the ranking page."""

    indie_only: bool = False
    max_complexity: float = 6.0
    score_min: float = 0.0
    score_max: float = 100.0
    tags: tuple = field(default_factory=tuple)
    n: int | None = 25


DEFAULT_SCORING = ScoringConfig()
DEFAULT_RANKING = RankingFilter()


def sql_list(values) -> str:
    """Render text values as a SQL list literal: 'a', 'b'."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
