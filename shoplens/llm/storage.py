"""Intermediate tables, kept where every executor can read them again."""

from shoplens.sources.workspace import save

__all__ = ["save"]
