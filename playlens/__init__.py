"""playlens: listening-history and audio-feature analytics on Apache Spark.

The package turns raw play-count reports, song/track check lines, attribute
files, audio features and genre labels into cleaned tables, profiles, samples,
classifiers and recommendations.  Every operator takes and returns Spark
DataFrames, so the same code runs on a laptop and on a large cluster.

Layout:
    functions   column expressions (count parsing, fixed-width cuts, hashing)
    sources     readers and writers for the input tables and exports
    operators   cleaning, listening statistics, profiling, sampling, metrics,
                classification and recommendation
    streaming   Structured Streaming versions of the cleaning and totals jobs
    plans       the named jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
