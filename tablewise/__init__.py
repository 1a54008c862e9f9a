"""tablewise: Spark-native table analytics.

Composable DataFrame operators (cleaning, profiling, segmentation, exact and
approximate statistics, reshaping) and the analyses built from them: game
monetisation, real-estate listings, a video-game catalogue, a catering market,
startup funding, a delivery app's user metrics and a talks dashboard.

Functions return DataFrames. Some run a job when called, to store a narrow
intermediate table or to read a few totals; none collects data rows to the driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python functions that run on executors (the ZIP reader and the phi-k solve) are
    # sent with their code, so executors need not have this package installed.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
