"""barsmith: trade-volume analytics and forecasting on Apache Spark.

Raw trade prints become gap-free 15-minute bars with activity, order-flow,
price, volatility and history features; bars become time-ordered training
frames and walk-forward folds; models are fitted and scored with Spark; stored
forecasts and tuning trials are summarised as DataFrames.

Every public function takes and returns DataFrames (or a SparkSession and a
data directory for the ready-made jobs in :mod:`barsmith.plans`).
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run them without installing it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
