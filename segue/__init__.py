"""Segue: playlist continuation on Apache Spark."""

from segue.plans.recommender import Recommender
from segue.session import build_session
from segue.settings import Settings

__all__ = ["Recommender", "Settings", "build_session"]
