"""Distributed training, persistence and scoring of default prediction models."""
