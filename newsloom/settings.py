"""Run configuration: reference time, directories and editorial policy."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

# Event categories, highest priority first.
CATEGORIES = (
    "insolvencia",
    "reestruturacao",
    "desinvestimento",
    "ma",
    "emissao",
    "captacao",
    "governanca",
    "liquidez",
)

# Keywords that flag a story as entertainment, and keywords removed from that blocklist as ambiguous.
BLOCKED_TERMS = ("filme", "cinema", "hollywood", "museu")
FORMER_BLOCKED_TERMS = ("estreia", "exposicao")

# Phrases that signal a company in distress, strongest first.
DISTRESS_TERMS = (
    "recuperacao judicial",
    "recuperacao extrajudicial",
    "falencia",
    "liquidacao",
    "default",
    "intervencao",
)

THRESHOLD_FIELDS = ("sim_high", "sim_low", "trgm_high")


class DefaultThreshold(float):
    """Marker type for a threshold that the caller did not set, so a stored threshold may override it."""


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run. Jobs never read the system clock, so every run is reproducible.

    Attributes:
        as_of: Reference time of the run. The CLI defaults it to the current time.
        state_dir: Directory where table changes are persisted. If unset, the job is a dry run that writes to a
            temporary directory with the same lifetime as the Spark application.
        site_dir: Output directory for Markdown and sitemap files; defaults to ``site`` under ``state_dir``.
        base_url: Scheme and host of the public site.
        blocked_terms: Keywords that reject an article before it is sent to any model.
        former_terms: Previously blocked keywords, retained for the keyword audit.
        distress_terms: Phrases that flag a rejected article for human review.
        core_weight: Weight of core fit in the relevance score; materiality gets the remainder.
        fallback_score: Score assigned to an approval that has no valid scores.
        stand_in: Name of an offline model stub whose stored responses are used when there is no model response.
        embeddings_table: Source of vectors for deduplication: the raw input table or ``computed_embeddings``.
        dimensions: Number of dimensions of a valid embedding.
        sim_high: Cosine similarity at or above which two articles are duplicates.
        sim_low: Cosine similarity at or above which they are possible duplicates, for a model to resolve.
        trgm_high: Headline trigram similarity at or above which they are duplicates; values above 1 disable it.
            Unless set explicitly, these three thresholds use the values last stored by ``adopt_thresholds``.
        window_days: Lookback window of publications for deduplication.
        calibration_days: Lookback window of publications for the similarity distributions.
        gate: Minimum relevance score required for publication.
        picks: Maximum number of articles published per slot.
        default_tier: Authority score for an outlet that has none in the registry.
        time_zone: Editorial time zone, used for publishing slots and reporting weeks.
        publish_hour: Local hour of the weekday publishing slot.
        lifetime_days: Number of days an article stays on the site.
        block_rows: Rows per side compared by one similarity task; bounds the task's memory usage.
    """

    as_of: datetime = datetime(2025, 3, 31, 10, tzinfo=UTC)
    state_dir: str | None = None
    site_dir: str | None = None
    base_url: str = "https://portal.example"

    blocked_terms: tuple[str, ...] = BLOCKED_TERMS
    former_terms: tuple[str, ...] = FORMER_BLOCKED_TERMS
    distress_terms: tuple[str, ...] = DISTRESS_TERMS
    core_weight: Decimal = Decimal("0.6")
    fallback_score: int = 50
    stand_in: str | None = None

    embeddings_table: str = "article_embeddings"
    dimensions: int = 1536
    sim_high: float = DefaultThreshold(0.80)
    sim_low: float = DefaultThreshold(0.62)
    trgm_high: float = DefaultThreshold(0.55)
    window_days: int = 5
    calibration_days: int = 7

    gate: Decimal = Decimal(80)
    picks: int = 3
    default_tier: Decimal = Decimal("0.4")
    time_zone: str = "America/Sao_Paulo"
    publish_hour: int = 7
    lifetime_days: int = 30

    block_rows: int = 8192

    def __post_init__(self) -> None:
        if self.as_of.utcoffset() is None:
            raise ValueError("as_of needs a time zone")
        if not (-1 < self.sim_low <= self.sim_high <= 1 and self.trgm_high > 0):
            raise ValueError(
                "thresholds must satisfy -1 < sim_low <= sim_high <= 1 and 0 < trgm_high"
            )
        if min(self.picks, self.window_days, self.dimensions, self.block_rows) < 1:
            raise ValueError(
                "picks, window_days, dimensions and block_rows must be positive"
            )
        object.__setattr__(self, "as_of", self.as_of.astimezone(UTC))
        object.__setattr__(self, "base_url", self.base_url.rstrip("/"))

    @property
    def window(self) -> timedelta:
        return timedelta(days=self.window_days)

    @property
    def lifetime(self) -> timedelta:
        return timedelta(days=self.lifetime_days)

    @property
    def run_id(self) -> str:
        """Identifier of the run in the state directory. Restarting with the same ``as_of`` resumes the run."""
        return self.as_of.strftime("%Y%m%dT%H%M%S")


DEFAULT_SETTINGS = Settings()
