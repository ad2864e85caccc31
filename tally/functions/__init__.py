"""Column expressions shared by the operators; all run inside the JVM."""

from tally.functions.columns import (
    derived_uuid, iso_micros, parse_amount, parse_instant, trunc_millis, yyyymm)

__all__ = ["derived_uuid", "iso_micros", "parse_amount", "parse_instant", "trunc_millis", "yyyymm"]
