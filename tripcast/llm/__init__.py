"""Text preprocessing for LLM training: extraction, filtering, deduplication and output.

Unless documented otherwise, every operator in this package:

- treats null text as an empty string and processes text without truncation;
- accepts null or duplicate ids, producing one result per input row;
- returns an empty DataFrame with the usual schema for empty input;
- ignores or passes through other columns. Output columns overwrite input columns of the same name.
"""

from pyspark import cloudpickle

import tripcast

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tripcast)
