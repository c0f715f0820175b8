"""tripkit: Spark jobs for a ride log and a person-name tagging corpus.

Two domains share one library:

* the ride log: delivered CSV files become a raw layer with a reference
  date, a cleaned silver layer and a gold layer of daily summaries, plus
  profiling and monthly reports;
* the person-name corpus: lexicons and templates become labelled
  sentences, which are split, validated, encoded as sub-word ids, used to
  train a word tagger with Spark MLlib, and scored by entity.

Every operator is a plain function from DataFrames to a DataFrame so that
it composes with ``DataFrame.transform`` and leaves planning to Catalyst.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions with the tasks that use them, so Python
    # workers run its UDFs without needing the package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
