"""Spark jobs that turn scholarly metadata into a graph of publications, people and categories."""

from byline.graph import Graph, Person
from byline.sources.store import GraphStore

__all__ = ["Graph", "GraphStore", "Person"]
