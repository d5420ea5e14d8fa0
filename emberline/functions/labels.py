"""Category labels and display formatting for numeric values."""

from dataclasses import dataclass

from emberline.functions.arithmetic import denoise_float
from emberline.functions.text import sql_literal, sql_literals


@dataclass(frozen=True)
class Bands:
    """Named score ranges in ascending order. Each bound is the next band's inclusive minimum."""

    names: tuple[str, ...]
    bounds: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.names) != len(self.bounds) + 1:
            raise ValueError("Bands need exactly one more name than bounds.")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("Band bounds must rise.")

    def level(self, name: str) -> str:
        """Return the index of the named band, starting at 0 for the lowest."""
        return f"int(array_position(array({sql_literals(self.names)}), {name}) - 1)"


# Heat score regimes and the thresholds between them.
REGIMES = Bands(("Cold", "Normal", "Warm", "Overheated", "Extreme"), (30, 60, 75, 85))

# Labels for the net probability (rally minus decline); the first matching condition applies.
ASYMMETRY_LABELS = {
    "> 0.20D": "Strong upside asymmetry",
    "> 0.05D": "Mild bullish asymmetry",
    ">= -0.05D": "Neutral",
    ">= -0.20D": "Mild downside asymmetry",
    "< -0.20D": "Strong downside asymmetry",
}


def band_label(value: str, bands: Bands = REGIMES) -> str:
    """Return the band label for ``value`` without rounding it, or null if it is null."""
    conditions = [f"< {sql_literal(float(bound))}" for bound in bands.bounds] + [
        "IS NOT NULL"
    ]
    return _first_matching_label(value, dict(zip(conditions, bands.names, strict=True)))


def regime(score: str, bands: Bands = REGIMES) -> str:
    """Denoise an unrounded score and return its band label, or an empty string if it is null."""
    return f"coalesce({band_label(denoise_float(score), bands)}, '')"


def asymmetry_label(net_probability: str) -> str:
    """Return the asymmetry label for a net probability."""
    return _first_matching_label(net_probability, ASYMMETRY_LABELS)


def format_percent(fraction: str, digits: int = 0, signed: bool = False) -> str:
    """Format ``fraction`` as a percentage such as '+3.5%', using decimal HALF_UP rounding."""
    sign = f"CASE WHEN {fraction} < 0 THEN '-' ELSE {sql_literal('+' if signed else '')} END"
    magnitude = f"round(CAST(abs({fraction}) AS DECIMAL(24, 12)) * 100, {digits})"
    return f"concat({sign}, CAST({magnitude} AS STRING), '%')"


def _first_matching_label(value: str, labels: dict[str, str]) -> str:
    branches = (
        f"WHEN ({value}) {condition} THEN {sql_literal(label)}"
        for condition, label in labels.items()
    )
    return f"CASE {' '.join(branches)} END"
