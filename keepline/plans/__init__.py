"""Restartable batch jobs that orchestrate sources, operators and models."""
