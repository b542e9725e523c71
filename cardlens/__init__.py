"""cardlens: Spark jobs that score how well product images match the text of their listings.

The package is organised by role:

* ``sources``   - readers and writers for listing tables, image tables, vectors, logs and saved heads;
* ``functions`` - column expressions (stable sigmoid and softplus, text composition, label handling);
* ``operators`` - DataFrame-to-DataFrame building blocks (folds, ordering, losses, AUC, head scoring, training);
* ``plans``     - whole jobs over a folder of tables, one function per job taking ``(spark, tables_dir)``;
* ``streaming`` - Structured Streaming versions of the jobs that must follow data as it arrives.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so executors run its UDFs without having it installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_tasks()
