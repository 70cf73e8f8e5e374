"""Restartable batch jobs that read input, apply operators and publish output."""
