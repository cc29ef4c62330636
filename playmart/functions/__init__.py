"""Column expressions: every function here takes and returns Columns built
from Spark's own functions, so they run inside whole-stage code generation."""

from playmart.functions.text import (blanks_as_null, empty_as_null, truncate_utf8,
                                     utf8_length, is_blank)
from playmart.functions.time import (epoch_millis_to_timestamp, time_of_day, date_parts,
                                     week_start)

__all__ = ["blanks_as_null", "empty_as_null", "truncate_utf8", "utf8_length", "is_blank",
           "epoch_millis_to_timestamp", "time_of_day", "date_parts", "week_start"]
