"""Atomic writes that keep the last committed state readable if a job is interrupted."""
