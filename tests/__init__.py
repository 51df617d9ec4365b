"""Tests for platecast."""
