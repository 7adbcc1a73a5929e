"""Runnable jobs that read tables and compose operators."""
