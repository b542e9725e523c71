"""Readers and writers: listing tables, decoded images, vectors, side features, training logs and saved heads."""

from cardlens.sources.tables import read_table

__all__ = ["read_table"]
