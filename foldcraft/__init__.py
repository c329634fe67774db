"""foldcraft: distributed cross-validation, evaluation and fold-ensemble scoring on Spark.

The library assigns cross-validation folds to large tables, fits model presets on
every fold's training rows, scores the held-out rows, evaluates them with
distributed metric aggregates, stores fold models with their ordered feature
lists, and averages the stored fold models to score new rows.  All work is
expressed as DataFrame plans so that Catalyst and adaptive execution choose the
physical strategy.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python tasks run library functions without installing the package on
    executors: closures that reference them are pickled by value."""
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # pyspark without a bundled cloudpickle: install the package instead
        pass


_ship_by_value()
