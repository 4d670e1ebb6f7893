"""Streaming jobs that incrementally update a stored table as input files arrive.

Each run processes the available input and then stops. Rerun with the same ``output_dir`` to resume,
including after a failure: no rows are lost or double-counted.
"""

from wavepool.streaming.archive import (
    stream_dictionary_releases,
    stream_recode_responses,
    stream_wave_file_arrivals,
)
from wavepool.streaming.fieldwork import (
    stream_fieldwork_progress,
    stream_round_estimates,
)

__all__ = [
    "stream_dictionary_releases",
    "stream_fieldwork_progress",
    "stream_recode_responses",
    "stream_round_estimates",
    "stream_wave_file_arrivals",
]
