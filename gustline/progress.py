"""Fallback logging for job counts, previews and warnings when logging is not configured."""

import logging
import sys


class _FallbackHandler(logging.Handler):
    """Log handler that prints to stderr only while the root logger has no handlers."""

    def emit(self, record: logging.LogRecord) -> None:
        if not logging.getLogger().handlers:
            print(f"{record.name}: {record.getMessage()}", file=sys.stderr)


def enable_progress_logging() -> None:
    """Enable the library's progress logs. Raise the package logger's level to silence them."""
    logger = logging.getLogger(__package__)
    if logger.level == logging.NOTSET:
        logger.setLevel(logging.INFO)
    if not logger.handlers:
        logger.addHandler(_FallbackHandler())
