"""Tests for the corpus operators. All generated texts, chat turns and vectors are synthetic."""
