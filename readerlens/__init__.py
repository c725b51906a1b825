"""readerlens: book-rating analytics and recommendation as Spark DataFrame jobs.

Subpackages:
  sources    -- readers and writers for the raw exports and stored tables
  functions  -- column expressions (hashing, parsing, rounding helpers)
  operators  -- DataFrame -> DataFrame building blocks (cleaning, profiling,
                similarity, recommendation, models, evaluation, sketches)
  plans      -- end-to-end jobs that take a folder of input tables
  streaming  -- Structured Streaming jobs over the rating feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
