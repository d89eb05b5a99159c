"""Fixtures for the training-data operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    """A seeded random number generator for reproducible tests."""
    return random.Random(7)
