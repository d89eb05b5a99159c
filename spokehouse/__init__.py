"""A bike-share trip warehouse on Spark: loads, integrity checks, reports, streams and models."""

from spokehouse.session import build_session
from spokehouse.sources.warehouse import Warehouse
from spokehouse.star import Star

__all__ = ["Star", "Warehouse", "build_session"]
