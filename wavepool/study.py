"""Study configuration: the questions, scales and exceptions chosen by the analyst.

Operators do not hard-code particular waves or labels. Jobs read them from a ``Study``, whose
defaults describe the left-right and institutional trust series. The longer lists of search and
naming rules are stored as data in the ``label_rules`` table.
"""

import json
from dataclasses import dataclass, fields, replace
from pathlib import Path


@dataclass(frozen=True)
class Study:
    """Configuration for the two harmonized series."""

    # Pattern that identifies a wave's country variable by its label.
    country_pattern: str = "ISO "
    # Substrings of a value label that mark its code as non-response.
    nonresponse_markers: tuple[str, ...] = ("know", "DK", "NA", "Inap")

    # The left-right question: its full label, its range, and waves excluded as not comparable.
    scale_labels: tuple[str, ...] = ("LEFT-RIGHT PLACEMENT",)
    scale_range: tuple[int, int] = (1, 10)
    scale_centre: tuple[int, int] = (5, 6)
    scale_excluded_waves: tuple[str, ...] = ("SV5460",)
    # Pattern for id variable names, and (wave, name) exceptions.
    id_name_pattern: str = "^(v|uniqid|unique_id)"
    id_name_exceptions: tuple[tuple[str, str], ...] = (("SV6870", "caseid"),)
    # The long-run comparison includes countries surveyed before this year, excluding split samples.
    cohort_before_year: int = 2004
    cohort_excluded_countries: tuple[str, ...] = (
        "",
        "CY-TCC",
        "RS-KM",
        "DE-E",
        "DE-W",
        "GB-GBN",
        "GB-NIR",
        "GB",
        "DE",
    )

    # The trust questions: the pattern their labels match, and the first wave to include.
    battery_pattern: str = "TRUST|RELY"
    battery_first_wave: str = "SV3000"
    # Waves that rated trust on a multi-point scale; all others used yes/no.
    ten_point_waves: tuple[str, ...] = ("SV5140", "SV5620")
    four_point_waves: tuple[str, ...] = ("SV3580",)
    trend_since_year: int = 2004
    # Per-wave trust code mappings; null marks a code as missing, and unmapped codes are unchanged.
    # A mapping overrides the wave's default recode. In JSON: {"SV7120": {"1": "4", "2": "3", "9": null}}.
    wave_mappings: tuple[tuple[str, tuple[tuple[str, str | None], ...]], ...] = ()

    # Trend filters: these countries plus those in these regions, and these trust items. Empty means all.
    countries: tuple[str, ...] = ()
    regions: tuple[str, ...] = ()
    items: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # A string passed instead of a list would otherwise be iterated character by character and match nothing.
        for field in fields(self):
            if not isinstance(getattr(self, field.name), type(field.default)):
                raise TypeError(f"{field.name} must be given like {field.default!r}")

    @classmethod
    def from_json(cls, path: str, base: "Study | None" = None) -> "Study":
        """Load field overrides from a JSON file and apply them to ``base``, or to the default study."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return replace(
            base or cls(), **{name: _freeze(value) for name, value in overrides.items()}
        )

    def mappings(self) -> dict[str, dict[str, str | None]]:
        """Return ``wave_mappings`` as a dict keyed by wave and code, with numeric codes converted to strings."""
        return {
            wave: {
                str(code): None if value is None else str(value)
                for code, value in pairs
            }
            for wave, pairs in self.wave_mappings
        }


def _freeze(value):
    if isinstance(value, dict):
        return tuple((key, _freeze(item)) for key, item in value.items())
    return tuple(_freeze(item) for item in value) if isinstance(value, list) else value


DEFAULT_STUDY = Study()

# Trust in political institutions in the eastern countries, with multi-point scales binarized at the midpoint.
_TEN_POINT_TO_BINARY = tuple((str(code), str(int(code > 5))) for code in range(1, 11))
_FOUR_POINT_TO_BINARY = (("1", "1"), ("2", "1"), ("3", "0"), ("4", "0"))
EASTERN_TRUST_STUDY = Study(
    regions=("east",),
    items=("national_parliament", "national_government", "political_parties", "courts"),
    wave_mappings=(
        ("SV5140", _TEN_POINT_TO_BINARY),
        ("SV5620", _TEN_POINT_TO_BINARY),
        ("SV3580", _FOUR_POINT_TO_BINARY),
        ("SV7120", _FOUR_POINT_TO_BINARY),
    ),
)
