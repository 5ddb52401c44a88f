"""End-to-end jobs.

* ``reports``      -- sale-day rankings and buyer demographics (DataFrame API and Spark SQL)
* ``text_reports`` -- the same reports straight from delivered text lines
* ``activity``     -- whole-log activity per day, merchant, item and user
* ``quality``      -- data-quality checks, profile cleaning, label statistics
* ``features``     -- the ten pair features, scoring features, the training matrix
* ``evaluation``   -- vote and metric jobs with fixed stand-in voters
* ``model``        -- bagged trees: folds, bootstrap, sweep, scoring, tuning
* ``estimates``    -- bounded-memory distinct counts, quantiles and heavy hitters
* ``storage``      -- day-partitioned log, exactly-once ingest, upserts, incremental features
* ``blocks``       -- each building block run alone over the tables
"""
