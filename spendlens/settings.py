"""Configurable audit settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the six risk flags and three priority levels. All comparisons are inclusive."""

    high_utilisation_pct: float = 95.0
    low_staffing_utilisation_pct: float = 40.0
    material_spend_threshold_gbp: float = 10_000.0
    z_score_cutoff: float = 2.0
    high_travel_spend_percentile: float = 0.95
    high_uncapped_spend_percentile: float = 0.95
    high_total_spend_percentile: float = 0.95
    high_risk_flag_count: int = 3
    medium_risk_flag_count: int = 2

    def percentile_levels(self) -> dict[str, float]:
        """Return the peer percentile at or above which each ranked metric counts as high."""
        return {
            "total_spend": self.high_total_spend_percentile,
            "travel_spend": self.high_travel_spend_percentile,
            "uncapped_spend_total": self.high_uncapped_spend_percentile,
        }


DEFAULT_THRESHOLDS = Thresholds()

# Floating-point summation order is non-deterministic, so a score this close to a threshold is treated as equal to it.
SCORE_TOLERANCE = 1e-9
