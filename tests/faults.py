"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from nightrate.sources import files


def interrupt_after_next_write() -> AbstractContextManager:
    """Raise ``InterruptedError`` immediately after a table version is committed."""
    original_write_text = files.write_text

    def write_then_raise(spark, path, text):
        original_write_text(spark, path, text)
        raise InterruptedError(path)

    return mock.patch.object(files, "write_text", write_then_raise)
