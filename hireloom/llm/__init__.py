"""Operators that turn raw text into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Every row is a separate document, including duplicate rows and rows with duplicate or null ids.
- Other columns pass through. A result column overwrites an input column of the same name.
- An empty corpus returns an empty result with the usual schema.

Most operators read their input more than once, so the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
