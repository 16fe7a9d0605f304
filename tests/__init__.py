"""Tests for smeltlake."""
