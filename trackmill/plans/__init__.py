"""Idempotent batch jobs. Each reads stored input and overwrites its output."""
