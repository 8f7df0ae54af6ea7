"""vigil: Spark-native data work for continuously retrained security classifiers.

The package loads raw records into a feature store, profiles them, fits
versioned preprocessing, trains and compares Spark ML models, promotes the best
one, scores batches and streams, and turns reviewers' verdicts into labels and
retraining decisions.  It also prepares and evaluates image-annotation tables.

Modules:
    sources    -- readers and writers for tables, delimited text, archives, JDBC
    functions  -- column expressions (labels, JSON packing, Box-Cox, hashing)
    operators  -- DataFrame -> DataFrame building blocks (profiling, features,
                  preprocessing state, models, metrics, registry, feedback, images)
    plans      -- use-case presets and the jobs that compose the operators
    streaming  -- Structured Streaming ingestion, transformation and scoring
"""

__version__ = "0.1.0"
