"""Column expressions used across operators."""

from vitalstream.functions.json import as_text, is_json_null, member, member_text, strict_json
from vitalstream.functions.signal import is_finite, to_float32
from vitalstream.functions.time import (
    epoch_millis,
    event_time_from_created,
    label_time,
    utc_label,
    utc_wall_time,
    window_start_millis,
)

__all__ = [
    "as_text",
    "epoch_millis",
    "event_time_from_created",
    "is_finite",
    "is_json_null",
    "label_time",
    "member",
    "member_text",
    "strict_json",
    "to_float32",
    "utc_label",
    "utc_wall_time",
    "window_start_millis",
]
