"""foldwise: supervised-learning studies on Spark DataFrames.

The package turns a tabular regression study (load, profile, split, scale,
fit, cross-validate, tune, report) and an image-classification study (class
subsets, validation tails, resizing, augmentation, batching, a trained head)
into Spark jobs.  Every operator takes and returns DataFrames; estimators
only bring summaries whose size does not grow with the row count back to the
driver.

Layout:

* ``functions`` - column expressions (seeded hashing, number parsing, pixel
  arithmetic).
* ``sources`` - readers and writers (tables, landed text lines, class
  dictionaries, the run log).
* ``operators`` - DataFrame operators (profiling, splits and ranks, scaling,
  linear and non-linear regressors, evaluation, tuning, images, run metrics).
* ``plans`` - the study queries, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over landed lines and run metrics.
"""

__version__ = "0.1.0"
