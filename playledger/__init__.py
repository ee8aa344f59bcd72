"""A Spark data warehouse for the listening activity of a music service."""

from playledger.plans.etl import resume_etl, run_etl
from playledger.session import build_session
from playledger.sources.files import Source
from playledger.sources.warehouse import Warehouse

__all__ = ["Source", "Warehouse", "build_session", "resume_etl", "run_etl"]
