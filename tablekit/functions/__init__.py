"""Column-level helpers: each takes and returns a ``pyspark.sql.Column``."""

from tablekit.functions.numbers import (
    clean_temp, decimal_text_to_double, floor_div, nan_to_null, pos_mod, round_half_even,
)
from tablekit.functions.text import casefold, collapse_ws, norm_code, split_words, strip_ws
from tablekit.functions.time import epoch_seconds_to_ntz, iso_utc_to_ntz, micros_between, month_label
