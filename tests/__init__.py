"""Tests for the viewrank library."""
