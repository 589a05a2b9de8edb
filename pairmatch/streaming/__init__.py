"""Scoring of candidate pairs as their files arrive (Structured Streaming)."""
