"""Readers and writers: input tables, sheet exports, form messages, prepared data and saved models."""
