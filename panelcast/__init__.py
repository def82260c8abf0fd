"""panelcast: distributed preparation, windowing, evaluation and training
analytics for panels of daily price series, built on Spark DataFrames."""

__version__ = "0.1.0"
