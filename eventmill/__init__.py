"""eventmill: turn raw clickstream tracking rows into named business events on Spark.

Rules are data (``eventmill.operators.rules``); they compile to built-in column
expressions, one scan of the log serves all of them (``eventmill.operators.routing``),
malformed rows are set aside with a reason, and each event feed is written as JSON
lines (``eventmill.sources.feeds``). Reports over the tracked events live in
``eventmill.plans``; continuous routing lives in ``eventmill.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
