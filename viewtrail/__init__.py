"""Spark pipelines that track a video platform's channels and videos and analyse and forecast views."""

__version__ = "0.1.0"
