"""Fixtures for the library tests (defined in ``conftest_shared``)."""

from __future__ import annotations

from conftest_shared import spark

__all__ = ["spark"]
