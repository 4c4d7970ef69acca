"""Tests for the costlane library."""
