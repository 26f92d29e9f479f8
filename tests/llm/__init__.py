"""Tests for the corpus operators. All text built by these tests is synthetic."""
