"""Thresholds that map scores to risk bands and priorities."""

from collections.abc import Sequence
from dataclasses import dataclass

from paywarden.functions.expressions import first_matching_label

RISK_BANDS = ("Critical", "High", "Medium", "Low")
NO_ALERT = "No Alert"
NO_REVIEW = "No Review"

# Team assigned to transaction alerts in each risk band.
ALERT_OWNERS = {
    "Critical": "Financial Crime Senior Analyst",
    "High": "Financial Crime Analyst",
    "Medium": "Operations Risk Analyst",
}


@dataclass(frozen=True)
class BandThresholds:
    """Minimum scores (inclusive) for the Critical, High and Medium risk bands."""

    critical: int
    high: int
    medium: int

    def band(self, score: str) -> str:
        """Map the score to Critical, High, Medium or Low."""
        return self._grade(score, RISK_BANDS)

    def priority(self, score: str, default: str) -> str:
        """Map the score to P1, P2 or P3 for the top three bands, or to `default` below them."""
        return self._grade(score, ("P1", "P2", "P3", default))

    def alerts(self, score: str) -> str:
        """Build a predicate that is true for scores in the Medium band or above."""
        return f"({score} >= {self.medium})"

    def _grade(self, score: str, labels: Sequence[str]) -> str:
        thresholds = zip(labels, (self.critical, self.high, self.medium))
        return first_matching_label(
            {label: f"{score} >= {threshold}" for label, threshold in thresholds},
            labels[-1],
        )


# Thresholds for rule scores, model percentiles, and composite scores that combine several risk signals.
RULE_THRESHOLDS = BandThresholds(critical=75, high=55, medium=30)
PERCENTILE_THRESHOLDS = BandThresholds(critical=99, high=95, medium=90)
COMBINED_THRESHOLDS = BandThresholds(critical=80, high=60, medium=35)
