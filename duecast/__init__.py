"""Collections analytics on Spark: which overdue loans will take up a payment option, and why."""

from duecast.sources.portfolio import Portfolio
from duecast.sources.schemas import MissingColumnsError

__all__ = ["MissingColumnsError", "Portfolio"]
