"""Group wide waves into shared Spark scans.

A scan has a single schema and reads each column from every file that contains it. Waves can therefore
share a scan only if its columns have no type conflicts between them, even in waves that did not request them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# Waves that request different columns share a scan until it produces this many unneeded values, which
# costs about as much as an extra scan. Large waves therefore read only their own columns.
MAX_EXTRA_VALUES = 10_000_000
MAX_SHARED_COLUMNS = 1000

_MAX_OPEN_SCANS = 32


class WaveColumns(NamedTuple):
    """A wave's requested (``wanted``) and type-conflicting (``contested``) columns, as name-to-type mappings."""

    folder: str
    n_rows: int
    wanted: Mapping[str, str]
    contested: Mapping[str, str]


@dataclass
class SharedScan:
    """The wave folders and columns to read in a single scan."""

    folders: list[str] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)
    contested: dict[str, set[str]] = field(default_factory=dict)
    n_rows: int = 0
    n_wanted_values: int = 0

    def admits(self, wave: WaveColumns) -> bool:
        """Return whether the wave can be added without a type conflict or exceeding the scan limits."""
        n_columns = len(self.columns) + sum(
            name not in self.columns for name in wave.wanted
        )
        n_extra_values = (
            n_columns * (self.n_rows + wave.n_rows)
            - self.n_wanted_values
            - len(wave.wanted) * wave.n_rows
        )
        return (
            n_extra_values <= MAX_EXTRA_VALUES
            and n_columns <= max(MAX_SHARED_COLUMNS, len(self.columns))
            and all(
                self.columns.get(name, dtype) == dtype
                for name, dtype in wave.contested.items()
            )
            and all(
                self.contested.get(name, {dtype}) == {dtype}
                for name, dtype in wave.wanted.items()
            )
        )

    def add(self, wave: WaveColumns) -> None:
        """Add a wave to this scan."""
        self.folders.append(wave.folder)
        self.columns |= wave.wanted
        for name, dtype in wave.contested.items():
            self.contested.setdefault(name, set()).add(dtype)
        self.n_rows += wave.n_rows
        self.n_wanted_values += len(wave.wanted) * wave.n_rows


def plan_shared_scans(waves: Iterable[WaveColumns]) -> list[SharedScan]:
    """Assign each wave to a recent compatible scan, or to a new one if none fits.

    Waves with similar columns should be adjacent in the input.
    """
    scans = []
    for wave in waves:
        scan = next(
            (scan for scan in reversed(scans[-_MAX_OPEN_SCANS:]) if scan.admits(wave)),
            None,
        )
        if scan is None:
            scans.append(scan := SharedScan())
        scan.add(wave)
    return scans
