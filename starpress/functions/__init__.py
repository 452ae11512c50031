"""Column expressions: text keys, zone-free time arithmetic, labels, aggregates, calendar."""
from .calendar import CALENDAR_END, CALENDAR_START, date_series, dim_date, in_calendar
from .labels import (ACTION_LEVELS, PERMITTED_AFTER, WORKFLOW_ACTIONS, action_level, canonical_action,
                     implied_status, notification_type, status_label)
from .text import case_fold, exceeds_width, rtrim_blanks, text_key, trimmed_length, word_count
from .time import (date_key, epoch_micros, hour_start, iso_week_start, month_start, ntz,
                   seconds_between)

__all__ = [
    "case_fold", "CALENDAR_END", "CALENDAR_START",
    "date_series", "dim_date", "in_calendar", "ACTION_LEVELS", "PERMITTED_AFTER", "WORKFLOW_ACTIONS", "action_level",
    "canonical_action", "implied_status", "notification_type", "status_label", "exceeds_width",
    "rtrim_blanks", "text_key", "trimmed_length", "word_count", "date_key", "epoch_micros",
    "hour_start", "iso_week_start", "month_start", "ntz", "seconds_between",
]
