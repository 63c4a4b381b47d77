"""Column expressions used by the operators and jobs."""

from trellis.functions import numbers, text, times

__all__ = ["numbers", "text", "times"]
