"""Planning calendars and actual-versus-target study reports on Apache Spark."""

from studypace.periods import Period

__all__ = ["Period"]
