"""Restartable jobs that validate their inputs, chain operators, publish tables and report metrics."""
