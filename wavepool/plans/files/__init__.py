"""Jobs that ingest downloaded wave files, each with its own schema."""

from wavepool.plans.files.ingest import (
    build_dictionary,
    discover_wave_files,
    extract_value_labels,
    ingest_labelled_files,
    stack_csv_waves,
)
from wavepool.plans.files.sync import sync_wave_archive

__all__ = [
    "build_dictionary",
    "discover_wave_files",
    "extract_value_labels",
    "ingest_labelled_files",
    "stack_csv_waves",
    "sync_wave_archive",
]
