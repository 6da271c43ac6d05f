"""A Spark data lake for child literacy indicators, from raw results to scorecards and forecasts."""

from cartilha.programme import Programme
from cartilha.sources.lake import Lake

__all__ = ["Lake", "Programme"]
