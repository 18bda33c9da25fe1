"""Analyses over the typed event table, each a lazy ``DataFrame -> DataFrame``."""
